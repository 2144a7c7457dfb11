"""Column functions that read tweet and score payloads.

Found tweets come in two layouts:

* JSON in the public v1.1 tweet layout, read with ``from_json`` against a
  declared schema;
* an older ``{key=value, key=value, ...}`` object dump, with nested
  ``user={...}`` and ``retweeted_status={...}`` objects and times written as
  ``java.util.GregorianCalendar[...]`` whose MONTH counts from 0.

Everything here is a built-in expression, so parsing stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from botlens.schemas import JSON_STATUS

# A dump key: an identifier followed by '='. An entry ends at ', ' followed by a
# key, or at the closing brace of its object.
_KEY = r"[A-Za-z_][A-Za-z0-9_]*"
_ENTRY_END = rf"(?:, {_KEY}=|\}}$)"
# A nested object without braces in its texts, read as far as it goes when a dump is cut off or damaged.
# Possessive quantifiers keep the JVM regex engine from recursing per character.
_SIMPLE_OBJECT = r"\{(?:[^{}]++|\{[^{}]*+\})*+\}"
# Entries that hold what people typed; only these may contain braces of their own.
_TYPED = "(?:text|full_text|name|description|location)="
_PLAIN = rf"[^{{}},]*+(?:,(?! {_KEY}=)[^{{}},]*+)*+"
# A typed text up to one of its braces, or to the next entry. Only the braces leave a choice of where it ends, so a
# damaged dump with many entries takes no longer than a whole one.
_TYPED_RUN = rf"[^,}}]*+(?:,(?! {_KEY}=)[^,}}]*+)*+"
#: Objects within objects that a dump is read to.
_LEVELS = 16


def _entry(levels: int) -> str:
    """Pattern of one entry of a dump object, with at most ``levels`` objects inside each other."""
    inner = rf"\{{(?:{_entry(levels - 1)}(?:, |(?=\}})))*\}}|" if levels else ""
    return rf"(?:{_TYPED}{_TYPED_RUN}(?:\}}{_TYPED_RUN})*?|(?!{_TYPED}){_KEY}=(?:{inner}{_PLAIN}))(?=, {_KEY}=|\}})"


# A brace in a typed text can look like the end of its object. An object is therefore
# taken only where the entries after it, too, can be read up to the end of the dump.
_ENTRY = _entry(_LEVELS)
_BEFORE = rf"^\{{(?:{_ENTRY}, )*?|, "
_OBJECT = rf"\{{(?:{_ENTRY}(?:, |(?=\}})))*\}}(?=(?:, {_ENTRY})*\}}$)|{_SIMPLE_OBJECT}"


def payload_form(payload: Column | str) -> Column:
    """'json' when the payload starts with '{"', otherwise 'dump'."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.when(c.startswith('{"'), F.lit("json")).otherwise(F.lit("dump"))


# ---------------------------------------------------------------- JSON layout


def parse_json_status(payload: Column | str) -> Column:
    """The tweet as a struct of the fields the reports use (see ``JSON_STATUS``)."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.from_json(c, JSON_STATUS)


def twitter_time(text: Column) -> Column:
    """Parse 'EEE MMM dd HH:mm:ss +ZZZZ yyyy' to a UTC timestamp.

    Spark cannot parse a weekday name, so the leading 'EEE ' is skipped; the
    offset is honoured, so the result does not depend on the session zone.
    """
    return F.try_to_timestamp(F.substring(text, 5, 64), F.lit("MMM dd HH:mm:ss Z yyyy"))


# ---------------------------------------------------------------- dump layout


def blank_retweet(payload: Column) -> Column:
    """The dump with its outer ``retweeted_status={...}`` object replaced by '#'."""
    blanked = F.regexp_replace(payload, rf"({_BEFORE})retweeted_status=(?:{_OBJECT})", "$1retweeted_status=#")
    return F.when(payload.contains("retweeted_status="), blanked).otherwise(payload)


def blank_user(no_retweet: Column) -> Column:
    """The output of ``blank_retweet`` with its outer ``user={...}`` object replaced by '#'."""
    return F.regexp_replace(no_retweet, rf"({_BEFORE})user=(?:{_OBJECT})", "$1user=#")


def dump_outer(payload: Column) -> Column:
    """The dump with its nested ``retweeted_status`` and ``user`` objects blanked.

    What remains holds only the outer entries, so an entry lookup on it can
    never pick up a key from inside a nested object.
    """
    return blank_user(blank_retweet(payload))


def user_object(no_retweet: Column) -> Column:
    """The outer ``user={...}`` object of a ``blank_retweet`` output, braces included.

    '' when the dump has no outer user object; a found object always starts
    with '{', so the two cannot be confused.
    """
    return F.regexp_extract(no_retweet, rf"(?:{_BEFORE})user=({_OBJECT})", 1)


def dump_user(payload: Column) -> Column:
    """The outer ``user={...}`` object of a dump, braces included; null if absent."""
    found = user_object(blank_retweet(payload))
    return F.when(found != F.lit(""), found)


def marked_entry(obj: Column, key: str) -> Column:
    """Entry ``key`` of a dump object in one regex pass, as '=' followed by its value.

    '' when the entry is absent, '=' when it is present but empty or never
    closed. ``unmark`` turns the result into the value or null; keeping the
    two steps in separate projections lets each regex run once per row.
    """
    return F.regexp_extract(obj, rf"(?s)(?:^\{{|, ){key}(=(?:.*?(?={_ENTRY_END}))?)", 1)


def unmark(marked: Column) -> Column:
    """The value of a ``marked_entry`` result: null when absent, else the text after '='."""
    return F.when(marked != F.lit(""), F.substring(marked, 2, 1 << 30))


def dump_entry(obj: Column, key: str) -> Column:
    """Value of entry ``key`` of a dump object (nested objects already blanked).

    Null when the entry is absent; an entry that is present but empty gives ''.
    """
    present = rf"(?:^\{{|, ){key}="
    pattern = rf"(?s)(?:^\{{|, ){key}=(.*?){_ENTRY_END}"
    return F.when(obj.rlike(present), F.regexp_extract(obj, pattern, 1))


def _calendar_field(calendar: Column, field: str) -> Column:
    return F.regexp_extract(calendar, rf"[\[,]{field}=([0-9]+)", 1)


def calendar_time(calendar: Column) -> Column:
    """Timestamp of a ``java.util.GregorianCalendar[...]`` dump, in UTC.

    MONTH counts from 0, so 1 is added. A zone other than Etc/UTC, a missing
    field or a date that does not exist gives null.
    """
    zone = F.regexp_extract(calendar, r'ZoneInfo\[id="([^"]*)"', 1)
    month = _calendar_field(calendar, "MONTH")
    # try_ forms: a corrupt MONTH (empty, or too long for an int) gives null, not a failed job.
    month1 = F.try_add(month.try_cast("int"), F.lit(1)).cast("string")
    parts = [
        F.lpad(_calendar_field(calendar, "YEAR"), 4, "0"),
        F.lit("-"),
        F.lpad(month1, 2, "0"),
        F.lit("-"),
        F.lpad(_calendar_field(calendar, "DAY_OF_MONTH"), 2, "0"),
        F.lit(" "),
        F.lpad(_calendar_field(calendar, "HOUR_OF_DAY"), 2, "0"),
        F.lit(":"),
        F.lpad(_calendar_field(calendar, "MINUTE"), 2, "0"),
        F.lit(":"),
        F.lpad(_calendar_field(calendar, "SECOND"), 2, "0"),
        F.lit("+0000"),
    ]
    stamp = F.try_to_timestamp(F.concat(*parts), F.lit("yyyy-MM-dd HH:mm:ssZ"))
    return F.when(zone == F.lit("Etc/UTC"), stamp)


# ---------------------------------------------------------------- common


def starts_retweet(text: Column) -> Column:
    """A retweet by the prefix rule: the text starts with upper-case 'RT'."""
    return F.coalesce(text.startswith("RT"), F.lit(False))


# The english score in either layout: '"english": 0.43' or 'english=0.43'.
_SCORE_PATTERN = (
    r'(?:^\{|,)\s*"?english"?\s*[:=]\s*'
    r"([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\s*(?:,|\})"
)


def english_score(scores: Column | str) -> Column:
    """The ``english`` entry of a score map, JSON or dump, as a double.

    The whole number is read, exponent included (9.5E-4 is 0.00095); null
    when the entry is absent.
    """
    c = F.col(scores) if isinstance(scores, str) else scores
    return F.when(c.rlike(_SCORE_PATTERN), F.regexp_extract(c, _SCORE_PATTERN, 1).try_cast("double"))
