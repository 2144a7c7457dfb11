"""The forest separates made-up keys from made-up look-alikes that it has not seen."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from botlens.llm import secrets


def test_held_out_findings(documents):
    # All keys, hashes and numbers are made up for the test.
    rng = random.Random(1)
    def pick(chars, n):
        return "".join(rng.choices(chars, k=n - 1)) + "7"
    texts, real = [], {}
    for n in range(300):
        real[n] = n % 2
        key = pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 20) if n % 2 else rng.choice([pick("0123456789", 16), "the-usual-words-and-more-" + pick("12", 2)])
        texts.append(f"the usual words {key} and more")
    texts += [None, "", "no candidates here", "short1 " * 500]
    found = secrets.described(secrets.candidates(documents(*texts)))
    labelled = found.withColumn("label", (F.col("doc_id") % 2).cast("int"))
    model = secrets.train(labelled.where("doc_id < 200"))
    rows = secrets.scan(found.where("doc_id >= 200"), model).collect()
    assert len(rows) == 100 and all(r.secret == bool(real[r.doc_id]) for r in rows)
    assert secrets.train(labelled.where("label = 1")) is None
    assert secrets.scan(secrets.described(secrets.candidates(documents("a b"))), None).count() == 0
