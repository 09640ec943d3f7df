"""newsbeat: daily topic rankings and feed analytics over news knowledge-graph feeds, on Spark.

The package reads tab-separated knowledge-graph feed lines (27 fields per record), unpacks the
packed name lists, counts names per day by mentions or by records, ranks them, and renders the
results as JSON reports. Around that core it offers trend, source, quality, loading, sketch,
graph, learning and streaming jobs over the same feed.

Layout:
    functions/  Column -> Column building blocks (stamps, name lists, fields, JSON).
    sources/    Readers for the feed table and for raw feed files.
    operators/  DataFrame -> DataFrame steps (records, counting, ranking, reports, graphs).
    sinks/      Writers for the JSON reports and tables.
    plans/      End-to-end jobs; each takes (spark, tables_dir) and returns a DataFrame.
    streaming/  Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
