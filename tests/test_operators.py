"""Each building-block operator on small built rows, odd rows included, against hand-derived results."""

import math
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmill.functions import scalars
from gridmill.operators import aggregate, mapping, relational, setops
from gridmill.sources import files
from gridmill.sources.sinks import kafka_payload, write_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def people(spark):
    return spark.createDataFrame(
        [(1, "Ann", "Lee", 3.5), (2, "bob", "Lee", None), (3, None, "Kim", 4.0), (3, None, "Kim", 4.0)],
        "id int, First string, last string, gpa double")


def test_projections(people):
    assert relational.select_columns(people, "first", "ID").columns == ["first", "ID"]
    derived = relational.derive_columns(people, {"one": F.lit(1), "gpa": F.col("gpa") * 2})
    assert rows(derived.select("id", "gpa", "one"))[0] == (1, 7.0, 1)
    assert relational.rename_columns(people, {"gpa": "label"}).columns[-1] == "label"
    assert relational.drop_columns(people, "gpa", "last").columns == ["id", "First"]


def test_flatten_fields(spark):
    df = spark.createDataFrame([(1, ("a", (2.5,))), (2, None)], "id int, f struct<k:string, g:struct<x:double>>")
    out = relational.flatten_fields(df, {"k": "f.k", "x": "f.g.x"}, keep=["id"])
    assert rows(out) == [(1, "a", 2.5), (2, None, None)]


def test_filters(spark, people):
    assert [r.id for r in relational.filter_regex(
        spark.createDataFrame([(1, "no"), (2, "a1"), (3, None)], "id int, c string"), "c", r"\d+").collect()] == [2]
    assert rows(relational.filter_like(people, "First", "%o%").select("id")) == [(2,)]
    assert rows(relational.filter_not_in(people, "First", ["ann"]).select("id")) == [(1,), (2,)]
    assert rows(relational.filter_not_in(people, "First", ["ANN"], ignore_case=True).select("id")) == [(2,)]
    band = "(gpa > 3.0 AND gpa < 4.5) OR gpa = 1.0"
    assert rows(relational.filter_compound(people, band).select("id")) == [(1,), (3,), (3,)]
    arrays = spark.createDataFrame([([1, 2],), ([1],), (None,)], "a array<int>")
    assert relational.filter_array_size(arrays, "a", 2).count() == 1


def test_drop_nulls_drops_nan_too(spark):
    df = spark.createDataFrame([(1.0, 1.0), (float("nan"), 1.0), (None, 2.0), (3.0, None)], "a double, b double")
    assert rows(relational.drop_nulls(df)) == [(1.0, 1.0)]
    assert rows(relational.drop_nulls(df, ["a"])) == [(1.0, 1.0), (3.0, None)]


def test_joins(spark):
    left = spark.createDataFrame([(1, "x"), (None, "y"), (2, "z"), (2, "z")], "k int, v string")
    right = spark.createDataFrame([(1, "one"), (None, "null"), (3, "three")], "k int, w string")
    assert rows(relational.join_inner(left, right, "k", broadcast_right=True)) == [(1, "x", "one")]
    # Left rows repeat; null keys never match, so they survive the anti join.
    assert bag(relational.join_anti(left, right.filter("k IS NOT NULL"), "k")) == Counter([(None, "y"), (2, "z"), (2, "z")])
    customers = spark.createDataFrame([(1, "Ann")], "cid int, name string")
    parts = spark.createDataFrame([(7, "bolt")], "pid int, part string")
    facts = spark.createDataFrame([(1, 7), (1, 7), (2, 7)], "cid int, pid int")
    joined = relational.join_bridge(customers, facts, parts, "cid", "pid")
    assert sorted(joined.columns) == ["cid", "name", "part", "pid"]
    assert joined.count() == 2


def test_aggregates(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 5), ("b", None)], "k string, v int")
    assert bag(aggregate.count_by_key(df, "k")) == Counter([(None, 1), ("a", 2), ("b", 1)])
    out = aggregate.group_aggregate(df, ["k"], {"n": F.count("v"), "top": F.max("v"), "s": F.sum("v")})
    assert bag(out) == Counter([(None, 1, 5, 5), ("a", 2, 2, 3), ("b", 0, None, None)])
    assert aggregate.count_rows(df.filter("false")).first()["rows"] == 0
    assert bag(aggregate.sum_by_key(df, "k", "v")) == Counter([(None, 5), ("a", 3), ("b", None)])


def test_reduce_concat_orders_and_skips_nulls(spark):
    df = spark.createDataFrame([("p", "b", 2), ("p", None, 1), ("p", "a", 3), ("q", "z", 1)], "g string, s string, o int")
    assert rows(aggregate.reduce_concat(df, "s", "o", keys=["g"])) == [("p", "ba"), ("q", "z")]
    assert rows(aggregate.reduce_concat(df, "s", "s", keys=["g"], sep="-")) == [("p", "a-b"), ("q", "z")]


def test_a_large_group_is_joined_up_in_pieces(spark):
    words = [f"w{(i * 7919) % 20000:05d}" for i in range(20000)]
    df = spark.createDataFrame([("big", w) for w in words] + [("small", "x"), (None, "y"), ("none", None)], "g string, s string")
    out = aggregate.reduce_concat(df, "s", "s", ["g"], sep=" ", count="n")
    assert {r.g: (r.concatenated, r.n) for r in out.collect()} == {
        "big": (" ".join(sorted(words)), 20000), "small": ("x", 1), None: ("y", 1), "none": (None, 1)}
    dealt = df.repartitionByRange(8, "g", "s").groupBy(F.spark_partition_id()).agg(F.count_if(F.col("g") == "big").alias("n"))
    assert max(r.n for r in dealt.collect()) < 10000  # no task sorts half of the large group


def test_money_sum_is_exact(spark):
    df = spark.createDataFrame([(0.1,)] * 10 + [(0.2,)] * 10, "p double")
    assert df.agg(aggregate.money_sum("p", "t")).first()["t"] == 3.0


def test_sorts_and_top_k(spark):
    df = spark.createDataFrame([(1, "b"), (3, "a"), (None, "c"), (3, "0")], "n int, s string")
    assert [r.n for r in relational.sort_rows(df, F.asc("n")).collect()] == [None, 1, 3, 3]
    assert [r.n for r in relational.sort_rows(df, F.desc("n")).collect()][-1] is None
    top = relational.top_k(df, "n", 2, tie_break=[F.asc("s")]).collect()
    assert [(r.n, r.s) for r in top] == [(3, "0"), (3, "a")]
    ranked = relational.rank_rows(relational.top_k(df, "n", 2, [F.asc("s")]), [F.desc("n"), F.asc("s")])
    assert [r["rank"] for r in ranked.collect()] == [1, 2]


def test_preview_rows_cut_text(spark):
    df = spark.createDataFrame([(2, "x" * 25), (1, "short")], "id int, t string")
    out = relational.preview_rows(df, 1, 20, order_by=["id"]).collect()
    assert out == [Row(id=1, t="short")]
    assert relational.preview_rows(df, 5, 20, order_by=["id"]).collect()[1].t == "x" * 17 + "..."


def test_unions_replication_and_set_difference(spark):
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    x = spark.createDataFrame([(1, "p"), (1, "p")], "a int, b string")
    y = spark.createDataFrame([("q",)], "b string")
    assert bag(setops.union_by_name([x, y], schema)) == Counter([(None, "q"), (1, "p"), (1, "p")])
    assert setops.union_all(x, x, x).count() == 6
    assert rows(setops.replicate_rows(y, 3)) == [("q",)] * 3
    with pytest.raises(ValueError):
        setops.replicate_rows(y, 0)
    words = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "w string")
    stop = spark.createDataFrame([("b",), ("b",)], "w string")
    assert rows(setops.except_distinct(words, stop)) == [("a",), ("c",)]


def test_repartition_and_partition_sizes(spark):
    df = spark.range(1000)
    assert setops.repartition_rows(df, 5).rdd.getNumPartitions() == 5
    sizes = {r.partition: r.rows for r in setops.partition_sizes(df, 5).collect()}
    assert set(sizes) == set(range(5)) and sum(sizes.values()) == 1000
    assert all(180 <= n <= 220 for n in sizes.values())
    assert sum(r.rows for r in setops.partition_sizes(df.limit(2), 5).collect()) == 2


def test_scalar_functions(spark):
    df = spark.createDataFrame([("Lee", "Ann", [1.5, 2.5], "2026-02-30", -4.0, "negative"),
                                ("Kim", None, [], "2018-10-31", 9.0, None)],
                               "l string, f string, a array<double>, d string, x double, s string")
    out = df.select(scalars.concat_fields(F.col("l"), ", ", F.col("f")).alias("full"),
                    scalars.array_item("a", 1).alias("second"),
                    scalars.parse_date("d").alias("date"),
                    scalars.day_year_label(scalars.parse_date("d")).alias("label"),
                    scalars.square_root("x").alias("root"),
                    scalars.binary_label("s", "negative").alias("flag")).collect()
    assert out[0].full == "Lee, Ann" and out[1].full is None
    assert out[0].second == 2.5 and out[1].second is None
    assert out[0].date is None and out[1].label == "31_2018"
    assert math.isnan(out[0].root) and out[1].root == 3.0
    assert [r.flag for r in out] == ["true", "false"]
    assert df.select(scalars.truncate_text(F.lit("abcdefgh"), 5)).first()[0] == "ab..."


def test_decode_payload_replaces_invalid_bytes(spark):
    # Made-up payloads; the second holds a byte sequence that is not UTF-8.
    df = spark.createDataFrame([(bytearray("héllo".encode()),), (bytearray(b"a\xffb"),), (None,)], "v binary")
    assert [r[0] for r in df.select(scalars.decode_payload("v")).collect()] == ["héllo", "a�b", None]


def test_row_maps(spark):
    df = spark.createDataFrame([(1, "ERROR: disk: full", "w"), (2, "no colon", None)], "id int, line string, p string")
    assert rows(mapping.split_key_value(df, "line", keep=["id"])) == [(1, "ERROR", " disk: full"), (2, "no colon", None)]
    assert rows(mapping.prefix_values(df, "p", keep=["id"])) == [(1, "word: w"), (2, None)]
    assert rows(mapping.explode_words(df, "line", keep=["id"])) == [
        (1, "ERROR:"), (1, "disk:"), (1, "full"), (2, "colon"), (2, "no")]
    packed = mapping.pack_struct(spark.createDataFrame([(4.0,)], "n double"), "pair",
                                 {"n": F.col("n"), "root": F.sqrt("n")}).first()
    assert packed.pair.n == 4.0 and packed.pair.root == 2.0


def test_conform_records(spark):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("when", T.DateType()),
                           T.StructField("price", T.DoubleType())])
    df = spark.createDataFrame([("7", "2026-01-05", "1.5"), ("8", "05/01/2026", None)], "id string, when string, price string")
    out = mapping.conform_records(df, schema).collect()
    assert out[0].id == 7 and str(out[0].when) == "2026-01-05" and out[0].price == 1.5
    assert out[1].when is None


def test_map_partitions_builds_resource_once_per_partition(spark, scratch):
    df = spark.range(100).repartition(4).select(F.col("id").cast("long").alias("id"))

    def setup():
        name = uuid.uuid4().hex
        open(f"{scratch}/{name}", "w").close()  # leaves a trace of every build
        return name

    def fn(resource, batch):
        return batch[["id"]].assign(built=resource)

    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(key)
    spark.conf.set(key, "10")  # several batches in each partition
    rows = mapping.map_partitions(df, setup, fn, "id long, built string").collect()
    spark.conf.set(key, previous)
    assert sorted(r.id for r in rows) == list(range(100))
    assert len({r.built for r in rows}) == len(os.listdir(scratch)) == 4


def test_readers_and_round_trips(spark, scratch):
    base = spark.createDataFrame([(1, "a;b", "12/28/16"), (2, None, "1/2/20")], "id int, name string, d string")
    base.write.option("header", True).option("sep", ";").option("quote", "^").csv(f"{scratch}/dialect")
    typed = files.read_csv_dialect(spark, f"{scratch}/dialect", date_format="M/d/yy")
    assert dict(typed.dtypes)["id"] == "int"
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("d", T.DateType())])
    declared = files.read_csv_schema(spark, f"{scratch}/dialect", schema, sep=";", quote="^", escape="^",
                                     date_format="M/d/yy")
    assert sorted((r.id, r.name, str(r.d)) for r in declared.collect()) == [(1, "a;b", "2016-12-28"), (2, None, "2020-01-02")]
    base.write.json(f"{scratch}/json")
    assert files.read_json_lines(spark, f"{scratch}/json").count() == 2
    with open(f"{scratch}/data.libsvm", "w") as fh:
        fh.write("1 1:0.5 3:2.0\n0\n")
    svm = files.read_libsvm(spark, f"{scratch}/data.libsvm", num_features=4).collect()
    assert sorted((r.label, tuple(r.features.toArray())) for r in svm) == [(0.0, (0.0,) * 4), (1.0, (0.5, 0.0, 2.0, 0.0))]


def test_drop_malformed_keeps_only_rows_that_parse(spark, scratch):
    with open(f"{scratch}/m.csv", "w") as fh:
        fh.write("a,b\n1,x\nnot-a-number,y\n3,z\n")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    assert rows(files.read_csv_drop_malformed(spark, f"{scratch}/m.csv", schema)) == [(1, "x"), (3, "z")]


def test_written_table_partitions_and_kafka_payload(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    path = write_table(df, f"{scratch}/t", partition_by=["k"])
    assert rows(spark.read.parquet(path).select("v", "k")) == [("a", 1), ("b", 2)]
    payload = kafka_payload(df, "v", key_col="k")
    assert payload.columns == ["key", "value"] and rows(payload) == [("1", "a"), ("2", "b")]
    assert kafka_payload(df, "v").columns == ["value"]
