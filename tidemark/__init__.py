"""tidemark: daily-price research workflows as Spark DataFrame operators.

Raw vendor bars become a clean (ticker, date) price panel; the panel becomes
per-ticker features and a direction label; classifiers are fitted and scored
with MLlib; supplied or fitted signals are backtested after transaction costs;
and the text files that experiment runs leave behind are summarised across
runs.  Every step is a lazy ``DataFrame -> DataFrame`` function; only sinks,
model fits and a few scalar decisions run Spark jobs.
"""

__version__ = "0.1.0"
