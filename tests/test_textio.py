"""Text exports: positional parsing, validation modes, writers and round trips.

All lines here are made up for the test, including the malformed ones.
"""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from linkloom.__main__ import main
from linkloom.operators import clean
from linkloom.plans import jobs
from linkloom.sources import textio


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_vertex_lines_trim_and_ignore_extra_fields(spark):
    raw = ["\t7 , Ann\t,3\r", '8,"Quoted" name,2', "9,Cy,4,extra", "10,,not-a-number"]
    got = sorted(tuple(r) for r in textio.read_vertex_lines(lines(spark, raw)).collect())
    assert got == [("10", "", None), ("7", "Ann", 3), ("8", '"Quoted" name', 2), ("9", "Cy", 4)]


@pytest.mark.parametrize("bad", ["1,Ann", "1,Ann,x", "", "1,Ann,,", "1,Ann,99999999999999999999"])
def test_bad_vertex_line_fails_by_default(spark, bad):
    with pytest.raises(PySparkException) as err:
        textio.read_vertex_lines(lines(spark, ["1,Ok,1", bad])).collect()
    assert "bad vertex line" in str(err.value)


def test_drop_mode_and_quarantine_partition_all_lines(spark):
    raw = ["1,Ok,1", "1,Ann", "1,Ann,x", "", "  ", "2,Bo,5,six", "3,,x", "1,Ann", "4,a,b,c,,,"]
    df = lines(spark, raw)
    good = textio.read_vertex_lines(df, "drop").count()
    bad = {(r.line, r.reason) for r in textio.quarantine_vertex_lines(df).collect()}
    quarantined = textio.quarantine_vertex_lines(df).count()
    assert good + quarantined == len(raw)
    assert ("1,Ann", "missing_field") in bad and ("1,Ann,x", "bad_count") in bad and ("", "missing_field") in bad
    assert quarantined == 6


def test_edge_lines(spark):
    raw = ["k1, 1 ,Ann,2,Bo,3\r", "k2,0,Ann,0,Bo", "k3,0,,0,Bo,x", "k4,0,Ann,0,Bo,x", "k5,1,A,2,B,4,extra"]
    df = lines(spark, raw)
    good = sorted(tuple(r) for r in textio.read_edge_lines(df, "drop").collect())
    assert good == [("k1", "1", "Ann", "2", "Bo", 3), ("k3", "0", "", "0", "Bo", None), ("k5", "1", "A", "2", "B", 4)]
    reasons = sorted((r.line, r.reason) for r in textio.quarantine_edge_lines(df).collect())
    assert reasons == [("k2,0,Ann,0,Bo", "missing_field"), ("k4,0,Ann,0,Bo,x", "bad_count")]


def test_write_and_read_back_round_trip(spark, scratch):
    raw = textio.read_vertex_lines(lines(spark, ["1,Ann,2", "1, Ann ,3", "2,Bo,-4", "3,Cy,9223372036854775806"]))
    merged = clean.merge_repeated_accounts(raw)
    out = f"{scratch}/accounts"
    textio.write_lines(merged, out, ["id", "name", "posts"])
    back = textio.read_vertex_lines(textio.read_lines(spark, out))
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in merged.collect())
    with pytest.raises(Exception):
        textio.write_lines(merged, out, ["id", "name", "posts"])


def test_unwritable_value_writes_nothing(spark, scratch):
    df = spark.createDataFrame([("1", "a,b", 1)], "id string, name string, posts bigint")
    out = f"{scratch}/nothing"
    with pytest.raises(textio.UnwritableValueError):
        textio.write_lines(df, out)
    assert not Path(out).exists()


def test_single_file_keeps_order_and_refuses_existing_target(spark, scratch):
    df = spark.range(0, 5000, numPartitions=7).selectExpr("CAST(id AS STRING) AS line", "id")
    target = f"{scratch}/one.txt"
    textio.export_single_file(df.select("line", "id"), target, order_by=["id"])
    assert Path(target).is_file()
    assert Path(target).read_text().splitlines() == [str(i) for i in range(5000)]
    numbered = textio.number_in_order(df.repartition(5), ["id"], f"{scratch}/numbered").collect()
    assert sorted((r.line_no, r.line) for r in numbered) == [(i + 1, str(i)) for i in range(5000)]
    with pytest.raises(FileExistsError):
        textio.export_single_file(df.select("line"), target)


def test_single_file_joins_parts_sorted_by_many_tasks(spark, scratch):
    df = spark.range(0, 5000, numPartitions=7).selectExpr("CAST(id AS STRING) AS line", "-id AS place")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df.orderBy("place").select("line").write.text(f"{scratch}/parts")
        textio.export_single_file(df, f"{scratch}/with space.txt", order_by=["place"])
        textio.export_single_file(df.limit(0), f"{scratch}/empty.txt", order_by=["place"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list(Path(scratch, "parts").glob("part-*"))) > 1
    assert Path(scratch, "with space.txt").read_text() == "".join(f"{i}\n" for i in reversed(range(5000)))
    assert Path(scratch, "empty.txt").read_text() == ""
    assert not list(Path(scratch).glob("*.parts-*"))


def test_cluster_lines_round_trip(spark, scratch):
    clusters = spark.createDataFrame([(-5, [-5, 3, 7]), (3, [-5]), (7, [-5])], "v bigint, members array<bigint>")
    out = f"{scratch}/clusters"
    textio.write_cluster_lines(clusters, out)
    back = textio.read_cluster_lines(textio.read_lines(spark, out))
    assert sorted((r.v, tuple(r.members)) for r in back.collect()) == [(-5, (-5, 3, 7)), (3, (-5,)), (7, (-5,))]


def test_cluster_line_with_junk_fails(spark):
    with pytest.raises(PySparkException):
        textio.read_cluster_lines(lines(spark, ["1,2", "3,x"])).collect()


def test_jobs_from_text_files(spark, scratch):
    base = Path(scratch)
    (base / "vertices.txt").write_text("1,Ann,2\n1,Ann,3\n2, Bob Li ,4\n3,,9\n4,Cy,1\n5,Zed,7\n6,Solo,6\n")
    (base / "edges.txt").write_text(
        "aaaaa1,0,Ann,2,Bob Li,1\naaaaa1,0,Ann,2,Bob Li,2\nbbbbb2,0,bobli,99,Cy,5\n"
        "ccccc3,7,Dee,0,Eve,1\nddddd4,0,Solo,0,Solo,2\neeeee5,1,Ann,0,,8\n"
    )
    jobs.merge_accounts_job(spark, str(base / "vertices.txt"), str(base / "accounts"))
    jobs.merge_reposts_job(spark, str(base / "edges.txt"), str(base / "reposts"))
    assert sorted((base / "accounts.csv").read_text().splitlines()) == sorted(
        ["1,Ann,5", "2,Bob Li,4", "4,Cy,1", "5,Zed,7", "6,Solo,6"]
    )
    jobs.recover_ids_job(spark, str(base / "accounts"), str(base / "reposts"), str(base / "recovered"))
    assert sorted((base / "recovered" / "unresolved.csv").read_text().splitlines()) == ["0,Eve,0", "7,Dee,0"]
    jobs.component_report_job(
        spark, str(base / "recovered" / "recovered"), str(base / "report.txt"), str(base / "accounts")
    )
    assert (base / "report.txt").read_text().splitlines() == ["1,6,Solo:6", "2,0,Dee:0,Eve:0", "3,10,Ann:5,Bob Li:4,Cy:1"]
    jobs.component_report_job(spark, str(base / "recovered" / "recovered"), str(base / "degree.txt"))
    assert (base / "degree.txt").read_text().splitlines() == ["1,4,Solo:4", "2,2,Dee:1,Eve:1", "3,16,Ann:3,Bob Li:8,Cy:5"]
    jobs.clusters_job(spark, str(base / "recovered" / "recovered"), str(base / "clusters"))
    jobs.cluster_report_job(
        spark, str(base / "accounts"), str(base / "recovered" / "recovered"), str(base / "clusters"), str(base / "clusters.txt")
    )
    assert (base / "clusters.txt").read_text().splitlines() == ["2,Dee:0,Eve:0", "3,Ann:5,Bob Li:4,Cy:1"]
    jobs.raw_to_report_job(spark, str(base / "vertices.txt"), str(base / "edges.txt"), str(base / "pipeline"))
    assert (base / "pipeline" / "report.txt").read_text().splitlines() == [
        "1,6,Solo:6",
        "2,0,Dee:0,Eve:0",
        "3,10,Ann:5,Bob Li:4,Cy:1",
    ]


def test_jobs_by_hash_key_drop_bad_lines(spark, scratch):
    # "an" and "c0" share a 32-bit hash; the last line of each file is made up to be bad.
    base = Path(scratch)
    (base / "vertices.txt").write_text("1,x,2\n3,c0,5\n4,y,many\n")
    (base / "edges.txt").write_text("k1,0,x,2,an,1\nk2,0,c0,0,y,1\nk3,1,x,2\n")
    vertices, edges = str(base / "vertices.txt"), str(base / "edges.txt")
    jobs.fill_missing_ids_job(spark, vertices, edges, str(base / "filled"), on_error="drop")
    assert (base / "filled.csv").read_text().splitlines() == ["k1,1,x,2,an,1", "k2,3,c0,0,y,1"]
    jobs.component_labels_job(spark, edges, str(base / "labels"), key="hash32", on_error="drop")
    assert (base / "labels.csv").read_text().splitlines() == ["an,120", "x,120", "y,120"]
    jobs.component_report_job(spark, edges, str(base / "report.txt"), vertices, key="hash32", on_error="drop")
    assert (base / "report.txt").read_text().splitlines() == ["3,7,an:5,x:2,y:0"]


def test_command_line_refuses_an_option_the_job_lacks():
    with pytest.raises(SystemExit):
        main(["diff-names", "a", "b", "out", "--key", "name"])
