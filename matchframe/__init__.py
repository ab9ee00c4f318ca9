"""matchframe: football match analytics as Spark DataFrame jobs.

The package turns landed results pages and feed payloads into a clean match
table, derives pre-match features from earlier matches only, selects
features, backtests and trains MLlib classifiers, and scores fixtures with a
weighted soft vote.  Every step is a DataFrame -> DataFrame function, so the
same code runs on a laptop and on a large cluster.

Layout:
    sources/    readers, landed-page and feed-payload parsers, sinks
    functions/  column expressions (parsing, calendar, exponential averages)
    operators/  table operators (reshaping, form, schedule, head-to-head,
                squad, matrix hygiene, validation, preparation, evaluation,
                models)
    plans/      end-to-end jobs (ingestion, feature matrix, training,
                prediction)
    streaming/  Structured Streaming ingestion of the feed
    jobs/       one (spark, tables_root) callable per published query
"""

__version__ = "0.1.0"
