"""Builders for small feed tables written by the tests themselves.

All names, sources, stamps and texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

N_FIELDS = 27


def line(record_id="r1", stamp="20150218230000", names="", source="src.example",
         collection="1", tone="1.5,2,0.5,2.5,10,0,100", persons="", orgs="", themes="",
         locations="", translation="", quotations="", n_fields=N_FIELDS) -> str:
    """A tab-separated feed line with the given fields; others are empty."""
    f = [""] * max(n_fields, N_FIELDS)
    f[0], f[1], f[2], f[3] = record_id, stamp, collection, source
    f[7], f[9], f[11], f[13], f[15] = themes, locations, persons, orgs, tone
    f[22], f[23], f[25] = quotations, names, translation
    return "\t".join(f[:n_fields])


def write_tables(folder: str, files: dict[str, list[str]], listed: dict[str, str] | None = None,
                 log: list[tuple[str, int, str, str]] | None = None,
                 sources: list[tuple[str, str | None]] | None = None) -> str:
    """Write gkg_lines (and optional feed_files, load_log, news_sources) Parquet tables."""
    os.makedirs(folder, exist_ok=True)
    rows = [(path, i + 1, text) for path, lines in files.items() for i, text in enumerate(lines)]
    pd.DataFrame(rows, columns=["file_path", "line_no", "line"]).to_parquet(
        f"{folder}/gkg_lines.parquet", index=False)
    listed = listed or {}
    ff = pd.DataFrame({
        "file_path": list(listed),
        "batch_at": [pd.Timestamp(_stamp_of(p), tz="UTC") for p in listed],
        "listed_at": [pd.Timestamp(v, tz="UTC") for v in listed.values()],
        "size_bytes": [sum(len(x.encode()) + 1 for x in files.get(p, [])) for p in listed],
        "md5": [None for _ in listed]})
    ff.to_parquet(f"{folder}/feed_files.parquet", index=False, coerce_timestamps="us")
    lg = pd.DataFrame(log or [], columns=["file_path", "run_id", "status", "logged_at"])
    lg["run_id"] = lg["run_id"].astype("int64")
    lg["logged_at"] = pd.to_datetime(lg["logged_at"], utc=True)
    lg.to_parquet(f"{folder}/load_log.parquet", index=False)
    ns = pd.DataFrame(sources or [("src.example", "AA")], columns=["source_name", "country"])
    ns["collection_id"] = 1
    ns["language"] = "eng"
    ns["added_on"] = dt.date(2015, 1, 1)
    ns["display_name"] = None
    ns.to_parquet(f"{folder}/news_sources.parquet", index=False)
    return folder


def _stamp_of(path: str) -> str:
    name = path.rsplit("/", 1)[-1][:14]
    return f"{name[:4]}-{name[4:6]}-{name[6:8]} {name[8:10]}:{name[10:12]}:{name[12:14]}"
