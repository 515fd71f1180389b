"""Delivered files, read back from disk."""

from __future__ import annotations

import csv
import glob
import hashlib
import io
from collections import defaultdict

from pyspark.sql import functions as F

from dimflow.plans import deliveries
from dimflow.sources.tables import VersionedTable, read_table


def files(spark, root) -> dict:
    """Content of every current file, each of which must be a single one."""
    found = {}
    for r in VersionedTable(spark, f"{root}/files").read().collect():
        [path] = glob.glob(f"{r.folder}/carrier={r.carrier}/month={r.month}/part-*")
        with open(path, "rb") as file:
            found[r.carrier, r.month] = file.read()
        assert hashlib.md5(found[r.carrier, r.month]).hexdigest() == r.md5
    return found


def test_files_hold_all_flights_and_match_their_checksums(spark, small, tmp_path):
    flights = read_table(spark, small, "flights")
    listed = deliveries.deliver(flights.repartition(6, "dest"), str(tmp_path))
    found = files(spark, str(tmp_path))
    text = lambda v: "" if v is None else str(v).lower() if isinstance(v, bool) else str(v)
    expected = defaultdict(list)
    for r in flights.collect():
        out = io.StringIO()
        csv.writer(out, lineterminator="\n").writerow([text(r[c]) for c in deliveries.COLUMNS])
        expected[r.carrier, r.flight_date.strftime("%Y-%m")].append(out.getvalue().encode())
    head = (",".join(deliveries.COLUMNS) + "\n").encode()
    assert found == {key: head + b"".join(sorted(lines)) for key, lines in expected.items()}
    rows = {(r.carrier, r.month): (r.row_count, r.bytes) for r in listed.collect()}
    assert rows == {key: (len(expected[key]), len(content)) for key, content in found.items()}


def test_a_file_delivered_again_replaces_the_earlier_one(spark, small, tmp_path):
    flights = read_table(spark, small, "flights").where("carrier < 'C'")
    root = str(tmp_path)
    deliveries.deliver(flights, root)
    first = files(spark, root)
    carrier, month = max(first)
    again = flights.where((F.col("carrier") == carrier) & (F.date_format("flight_date", "yyyy-MM") == month))
    odd = again.limit(1).withColumn("tail_number", F.lit('a "b", c\nd')).unionByName(again.limit(1).withColumn("tail_number", F.lit("")))
    assert deliveries.deliver(odd, root).select("carrier", "month", "row_count").collect() == [(carrier, month, 2)]
    now = files(spark, root)
    assert set(now) == set(first) and [key for key in now if now[key] != first[key]] == [(carrier, month)]
    rows = list(csv.reader(io.StringIO(now[carrier, month].decode())))
    assert sorted(row[2] for row in rows[1:]) == ["", 'a "b", c\nd'] and b',"",' in now[carrier, month]
