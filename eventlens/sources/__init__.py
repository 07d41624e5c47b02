"""Readers and parsers for the raw inputs.

Each parser returns typed rows plus an ``error`` column; ``accepted`` keeps
the well-formed rows (or fails the job on the first malformed one with
``on_error='fail'``) and ``rejected`` gives the quarantine rows.
"""

from eventlens.sources.files import read_table, read_raw_table, read_numbered_lines, spread, accepted, rejected
from eventlens.sources.behavior import parse_behavior_lines, ingest_behavior_log
from eventlens.sources.access import parse_access_lines, ingest_access_log
from eventlens.sources.changes import (
    live_envelopes, unique_envelopes, read_change_feed, parse_change_envelopes, decode_change_feed,
    snapshot_envelopes,
)

__all__ = [
    "read_table", "read_raw_table", "read_numbered_lines", "spread", "accepted", "rejected",
    "parse_behavior_lines", "ingest_behavior_log",
    "parse_access_lines", "ingest_access_log",
    
    
    "live_envelopes", "unique_envelopes", "read_change_feed", "parse_change_envelopes",
    "decode_change_feed", "snapshot_envelopes",
]
