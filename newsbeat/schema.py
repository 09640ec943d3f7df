"""The fixed layout of a knowledge-graph feed record."""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 fields of a feed record, in file order (position 0 first), as named by the feed format.
FEED_FIELDS = [
    "GKGRECORDID", "DATE", "SourceCollectionIdentifier", "SourceCommonName",
    "DocumentIdentifier", "Counts", "V2Counts", "Themes", "V2Themes", "Locations",
    "V2Locations", "Persons", "V2Persons", "Organizations", "V2Organizations", "V2Tone",
    "Dates", "GCAM", "SharingImage", "RelatedImages", "SocialImageEmbeds",
    "SocialVideoEmbeds", "Quotations", "AllNames", "Amounts", "TranslationInfo", "Extras",
]

# Positions of the fields the jobs use.
RECORD_ID = 0
STAMP = 1
COLLECTION = 2
SOURCE = 3
URL = 4
COUNTS = 5
THEMES = 7
LOCATIONS = 9
PERSONS = 11
PERSON_MENTIONS = 12
ORGANIZATIONS = 13
ORGANIZATION_MENTIONS = 14
TONE = 15
SCORES = 17
ALL_NAMES = 23
TRANSLATION = 25
EXTRAS = 26

# A record needs every field up to and including the name list.
MIN_RECORD_FIELDS = ALL_NAMES + 1

# All fields as text: the typed view derives dates and integers itself, so one bad value never
# blanks the rest of a record.
FEED_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in FEED_FIELDS])

# The feed table: one row per line of a feed file.
FEED_LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
    T.StructField("arrived_at", T.TimestampType(), True),
])
