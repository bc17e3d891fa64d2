"""Builders of small made-up export records for the tests.

Every name, id and date here is invented for the tests.
"""

from __future__ import annotations

import datetime as dt

TIMECARD_SCHEMA = (
    "timecard_id string, owner_name string, cs_segment string, fi_team string, resolution string, "
    "subresolution string, created_date string, assigned_to string, export_file string, line_no bigint, "
    "pulled_at timestamp"
)

FOOTER = ["Report title", "Copyright", "Confidential", "Generated By someone", "Example Company"]


def timecard_export(file: str, pulled: dt.datetime, records: list[tuple]) -> list[tuple]:
    """An export file: the given (id, owner, resolution, subresolution, created) records and a footer."""
    rows = []
    for i, (svc, owner, res, sub, created) in enumerate(records, start=1):
        rows.append((svc, owner, "Seg", "Team", res, sub, created, "L2 Person", file, i, pulled))
    for j, text in enumerate(FOOTER, start=len(records) + 1):
        rows.append((text, None, None, None, None, None, None, None, file, j, pulled))
    return rows
