"""Measure automated-account activity in large collections of tweets, on Spark.

The library turns lists of tweet IDs and stored answers of a tweet lookup
service and an account scoring service into daily reports of the share of
tweets that came from likely bots, and the share of those that were retweets.
Every step is a DataFrame-to-DataFrame function; the ``plans`` package wires
them into the jobs a data team runs.
"""
