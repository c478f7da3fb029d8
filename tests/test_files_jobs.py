"""Library jobs that read files or write tables, on rows the tests build."""

import os

import pytest
from pyspark.sql import functions as F

from gridmill.plans import grades, listings, parks, words
from gridmill.sources import schemas
from gridmill.sources.files import from_values, read_csv_header, read_json_multiline, read_text
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("tables", ["sf001", "odd_root"])
def test_listing_quarantine_and_preview_match_sql(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_same_rows(listings.listing_date_quarantine_query(spark, root), root,
                     listings.LISTING_DATE_QUARANTINE_SQL)
    assert_same_rows(listings.preview_listings_query(spark, root), root, listings.PREVIEW_LISTINGS_SQL)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


def test_listing_report_dates(spark):
    rows = [(1, "a", 10, 1.0, "2026-07-07"), (2, "b", None, 2.0, "2026-13-45"), (3, "c", 5, 3.0, "2026/01/02"),
            (4, "d", 5, 3.0, None), (5, "e", 5, 3.0, ""), (6, "f", 5, 3.0, "2026-01-02x"), (6, "f", 5, 3.0, "2026-01-02x")]
    df = spark.createDataFrame(rows, "id int, address string, sqft int, price double, vacant_by string")
    got = [(r.id, str(r.vacant_by) if r.vacant_by else None, r.formatedDate)
           for r in listings.listing_report(df).orderBy("id").collect()]
    assert got == [(1, "2026-07-07", "7_2026"), (2, None, None), (3, None, None), (4, None, None),
                   (5, None, None), (6, None, None), (6, None, None)]
    assert listings.listing_report(df).schema["id"].dataType.simpleString() == "bigint"


def test_listing_quarantine_reasons(spark, scratch):
    rows = [(1, " ",), (2, None), (3, "2026-02-30"), (4, "2026-02-28"), (4, "2026-02-28")]
    df = spark.createDataFrame([(i, "x", 1, 1.0, v) for i, v in rows],
                               "id long, address string, sqft int, price double, vacant_by string")
    valid, rejected = listings.quarantine_listings(df, f"{scratch}/q")
    assert sorted((r.id, r.reason) for r in rejected.collect()) == [(1, "missing"), (2, "missing"), (3, "unparsable")]
    assert valid.count() == 2 and valid.schema["vacant_by"].dataType.simpleString() == "date"


def test_preview_truncates_text(spark):
    df = spark.createDataFrame([(2, "x" * 25, 1, 1.0, "2026-01-01"), (1, "short", None, 2.0, None)],
                               "id long, address string, sqft int, price double, vacant_by string")
    got = listings.preview_listings(df).collect()
    assert [r.id for r in got] == [1, 2]
    assert got[1].address == "x" * 17 + "..."


def test_parks_from_files(spark, scratch):
    _write(f"{scratch}/n/a.json", """[
 {"datasetid": "ds", "recordid": "r1", "record_timestamp": "t",
  "fields": {"objectid": 7, "park_name": "Oak", "address": "1 A St", "playground": "Yes", "zip": "27701", "acres": 2.5},
  "geometry": {"type": "Point", "coordinates": [-78.9, 35.9]}},
 {"datasetid": "ds", "recordid": "r2", "record_timestamp": "t",
  "fields": {"objectid": 8, "park_name": "Elm", "address": null, "playground": null, "zip": "27701-1234"},
  "geometry": {"type": "Point", "coordinates": [-78.9]}},
 {"datasetid": "ds", "recordid": "r3", "record_timestamp": "t", "fields": {"objectid": 9}}
]""")
    header = ",".join(schemas.PARKS_FLAT_COLUMNS)
    blank = "," * (len(schemas.PARKS_FLAT_COLUMNS) - 8)
    _write(f"{scratch}/f/a.csv", header + "\n"
           + '11,Pine,s,c,"2 B St",t,Neighborhood PARK,"multi\nline",1,N/A,19100' + blank + "\n"
           + '12,Road,s,c,"3 C St",t,TRAIL,d,1,1.5,19101' + blank + "\n"
           + '13,Lot,s,c,"4 D St",t,,d,1,1.5,19102' + blank + "\n"
           + '14,Way,s,c,"5 E St",t,Parkway Median,d,1,0.25,19103' + blank + "\n")
    nested, flat = parks.read_park_registers(spark, f"{scratch}/n", f"{scratch}/f")
    got = {r.park_id: r for r in parks.harmonize_parks(nested, flat).collect()}
    assert set(got) == {"ds_7_Durham", "ds_8_Durham", "ds_9_Durham", "phil_11", "phil_14"}
    assert (got["ds_7_Durham"].geoX, got["ds_7_Durham"].geoY) == (-78.9, 35.9)
    assert got["ds_8_Durham"].geoY is None and got["ds_9_Durham"].geoX is None
    assert got["phil_11"].land_in_acres is None and got["phil_14"].land_in_acres == 0.25
    assert got["phil_11"].has_playground == "UNKNOWN"
    sizes = parks.park_partition_report(parks.harmonize_parks(nested, flat)).collect()
    assert [r.partition for r in sizes] == [0, 1, 2, 3, 4] and sum(r.rows for r in sizes) == 5
    city = {r.city: (r.parks, r.with_area, r.total_acres)
            for r in parks.park_acreage_by_city(parks.harmonize_parks(nested, flat)).collect()}
    assert city == {"Durham": (3, 1, 2.5), "Philadelphia": (2, 1, 0.25)}


def test_partition_report_even(spark):
    sizes = [r.rows for r in parks.park_partition_report(spark.range(10000).repartition(3)).collect()]
    assert sum(sizes) == 10000 and all(1800 <= s <= 2200 for s in sizes)


def test_word_frequency_lines(spark, scratch):
    # Made-up prose with a CR inside a word and mixed case.
    _write(f"{scratch}/t/a.txt", "The cat and the Cat\nca\rt sat, sat\n\n  a  b\n")
    got = [(r.word, r["count"]) for r in words.word_frequency(words.read_prose_lines(spark, f"{scratch}/t")).collect()]
    assert got == [("cat", 2), ("Cat", 1), ("b", 1), ("sat", 1), ("sat,", 1)]


def test_top_terms_keeps_repeats_and_ignores_stop_table_noise(spark, scratch):
    _write(f"{scratch}/j/a.json", '{"text": " Hello\\r\\nworld hello \\t"}\n{"text": null}\n{"text": "THE the x"}\n')
    stop = from_values(spark, ["the", "the", None, ""], "string", "word")
    got = [(r.word, r["count"]) for r in words.top_terms(words.read_message_bodies(spark, f"{scratch}/j"), stop).collect()]
    assert got == [("hello", 1), ("helloworld", 1), ("x", 1)]


def test_grade_report_bands(spark):
    # A grade average of exactly 3.0 is outside the band; the all-null row matches nothing.
    students = spark.createDataFrame([(1, 3.0), (2, 3.5), (3, 4.0), (4, 1.0), (5, 2.0), (6, 4.5), (3, 4.0),
                                      (None, None)], "student_id long, gpa double")
    got = sorted((r.student_id, r.letter_grade) for r in
                 grades.grade_report(students, grades.grade_chart(spark)).collect())
    assert got == [(2, "B+"), (3, "A"), (3, "A"), (4, "F")]


def test_readers(spark, scratch):
    _write(f"{scratch}/h/a.csv", "a,b\n1, x \n")
    assert read_csv_header(spark, f"{scratch}/h").first().b == " x "
    _write(f"{scratch}/txt/a.txt", "one\ntwo\n")
    assert read_text(spark, f"{scratch}/txt").count() == 2
    _write(f"{scratch}/arr/a.json", '[{"a": 1}, {"a": 2}]')
    assert read_json_multiline(spark, f"{scratch}/arr").count() == 2
    assert from_values(spark, [1.0, 4.0], "double").agg(F.sum("value")).first()[0] == 5.0
