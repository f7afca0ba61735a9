import hashlib
import os
import sqlite3
import uuid

import pytest

from warehouse_examples import multiset
from genomeframe.operators import registry
from genomeframe.plans.registry import register_genomes
from genomeframe.sinks.warehouse import Warehouse
from genomeframe.sources.genome_store import fetch_genomes, list_genome_store
from genomeframe.sources.sqlite import SQLiteTypeError, read_sqlite

# Made-up sample ids, some deliberately malformed, for the accession check.
IDS = ["SAMD00000344", "samn2", "SAM", "SAMN1\t", "SAMN1 ", "ERR1", " SAMN1", "", None,
       "ＳＡＭ1", "SRR4000123"]


def test_accession_check(spark):
    frame = spark.createDataFrame([(i, s) for i, s in enumerate(IDS)],
                                  "request_id bigint, sample_accession string")
    valid = [r.valid for r in registry.check_accessions(frame).orderBy("request_id").collect()]
    assert valid == [True, True, True, True, True, False, False, False, False, False, False]


def test_manifest_keeps_ids_as_given(spark):
    frame = spark.createDataFrame([("SAMN1\t",), ("samn2",), ("samn2",)], "sample_accession string")
    rows = registry.assembly_manifest(frame, "https://h/", "out/genomes/").collect()
    assert sorted((r.url, r.local_path) for r in rows) == [
        ("https://h/SAMN1\t.fa.gz", "out/genomes/SAMN1\t.fa.gz"),
        ("https://h/samn2.fa.gz", "out/genomes/samn2.fa.gz")]


def listing(spark, files):
    return spark.createDataFrame(
        [(f"file:/g/{name}", len(data), bytearray(data)) for name, data in files.items()],
        "path string, length bigint, content binary")


FILES = {"S1.fa.gz": b"\x1f\x8bcompressed", "S2.fa.gz": b"", "S3.fa.gz.part": b"xx",
         "md5_S4.sh": b"#!/bin/sh", "S5.fa.gz": b"abc"}


def test_pending_md5_and_orphans(spark):
    files = listing(spark, FILES)
    manifest = registry.assembly_manifest(
        spark.createDataFrame([("S1",), ("S2",), ("S3",), ("S4",), ("s1",)], "sample_accession string"),
        "https://h/")
    pending = {r.sample_accession for r in registry.pending_genomes(manifest, files).collect()}
    assert pending == {"S2", "S3", "S4", "s1"}
    md5s = {r.sample_accession: r.md5 for r in registry.genome_md5(files).collect()}
    assert md5s == {"S1": hashlib.md5(FILES["S1.fa.gz"]).hexdigest(), "S5": hashlib.md5(b"abc").hexdigest()}
    regs = spark.createDataFrame([("S1", "p", "x")], "sample_accession string, file_path string, md5 string")
    assert [r.sample_accession for r in registry.orphan_genome_files(files, regs).collect()] == ["S5"]


def test_verify_states(spark):
    files = listing(spark, FILES)
    regs = spark.createDataFrame(
        [("S1", "p", hashlib.md5(FILES["S1.fa.gz"]).hexdigest()), ("S5", "p", "stale"),
         ("S2", "p", "x"), ("S9", None, None)],
        "sample_accession string, file_path string, md5 string")
    regs = regs.unionByName(spark.createDataFrame([("S6", "p", "")], regs.schema))
    files = files.unionByName(listing(spark, {"S6.fa.gz": b"z"}))
    states = {r.sample_accession: r.state for r in registry.verify_checksums(
        regs, registry.genome_md5(files)).collect()}
    assert states == {"S1": "match", "S5": "mismatch", "S2": "missing_file", "S9": "missing_file",
                      "S6": "no_checksum"}


def test_upsert_cases(spark):
    old = spark.createDataFrame([("A", "a", "1"), ("B", "b", "2"), ("C", "c", "3")],
                                "sample_accession string, file_path string, md5 string")
    batch = spark.createDataFrame(
        [("B", "b2", None, 5), ("D", "d", "4", 1), ("D", "d2", "44", 2), ("C", "c9", "9", 1),
         ("C", "c9", "9", 1)],
        "sample_accession string, file_path string, md5 string, seq bigint")
    once = registry.upsert_registry(old, batch, "seq")
    expected = [("A", "a", "1"), ("B", "b2", None), ("C", "c9", "9"), ("D", "d2", "44")]
    assert multiset(once.collect()) == multiset(expected)
    assert multiset(registry.upsert_registry(once, batch, "seq").collect()) == multiset(expected)
    with pytest.raises(registry.NullRegistryKey):
        registry.upsert_registry(old, batch.unionByName(
            spark.createDataFrame([(None, "x", "y", 9)], batch.schema)), "seq")


def make_store(tmp):
    """A local genome folder and a file:// remote store holding made-up genomes."""
    local = tmp / "outputs" / "genomes"
    remote = tmp / "remote"
    local.mkdir(parents=True)
    remote.mkdir()
    (local / "SAMN1.fa.gz").write_bytes(b"already here")
    (local / "SAMN2.fa.gz").write_bytes(b"")
    for sid in ("SAMN1", "SAMN2", "SAMN3", "samn4\t"):
        (remote / f"{sid}.fa.gz").write_bytes(sid.encode())
    return local, f"file://{remote}/"


def test_fetch_copies_missing_files_once(spark, scratch):
    local, base = make_store(scratch)
    manifest = registry.assembly_manifest(spark.createDataFrame(
        [("SAMN1",), ("SAMN2",), ("SAMN3",), ("samn4\t",)], "sample_accession string"), base)
    files = list_genome_store(spark, str(local))
    pending = registry.pending_genomes(manifest, files)
    got = fetch_genomes(pending, str(scratch / "status1"), root=str(scratch))
    assert {(r.sample_accession, r.length) for r in got.collect()} == {
        ("SAMN2", 5), ("SAMN3", 5), ("samn4\t", 6)}
    assert (local / "SAMN1.fa.gz").read_bytes() == b"already here"
    assert not [p for p in os.listdir(local) if p.endswith(".part")]
    again = registry.pending_genomes(manifest, list_genome_store(spark, str(local)))
    assert fetch_genomes(again, str(scratch / "status2"), root=str(scratch)).count() == 0


def test_failed_fetch_raises_and_leaves_no_file(spark, scratch):
    local, base = make_store(scratch)
    manifest = registry.assembly_manifest(
        spark.createDataFrame([("SAMN404",)], "sample_accession string"), base)
    with pytest.raises(Exception):
        fetch_genomes(manifest, str(scratch / "status"), root=str(scratch))
    assert not [p for p in os.listdir(local) if p.startswith("SAMN404")]


def test_register_twice_gives_same_registry(spark, scratch):
    local, base = make_store(scratch)
    warehouse = Warehouse(spark, f"reg_{uuid.uuid4().hex[:8]}", str(scratch / "wh"))
    warehouse.replace("genomes", spark.createDataFrame(
        [("SAMN1", "old", "stale"), ("OTHER", "o", "m")],
        "sample_accession string, file_path string, md5 string"))
    requests = spark.createDataFrame(
        [(1, "SAMN1"), (2, "SAMN2"), (3, "SAMN3"), (4, "ERR1"), (5, None), (6, "SAMN3")],
        "request_id bigint, sample_accession string")
    first = register_genomes(warehouse, requests, base, str(scratch / "run1"), root=str(scratch))
    first_rows = first.registry.collect()
    rows = {r.sample_accession: r for r in first_rows}
    assert rows["OTHER"].md5 == "m"
    assert rows["SAMN1"].md5 == hashlib.md5(b"already here").hexdigest()
    assert rows["SAMN2"].md5 == hashlib.md5(b"SAMN2").hexdigest()
    assert rows["SAMN3"].file_path == "outputs/genomes/SAMN3.fa.gz"
    assert {r.sample_accession for r in first.rejected.collect()} == {"ERR1", None}
    second = register_genomes(warehouse, requests, base, str(scratch / "run2"), root=str(scratch))
    assert second.fetched.count() == 0
    assert multiset(second.registry.collect()) == multiset(first_rows)


def test_a_stopped_registration_resumes_with_its_work_folder(spark, scratch):
    local, base = make_store(scratch)
    warehouse = Warehouse(spark, f"reg_{uuid.uuid4().hex[:8]}", str(scratch / "wh"))
    requests = spark.createDataFrame([("SAMN3",), ("SAMN5",), ("ERR1",)], "sample_accession string")
    root = f"file://{scratch}"
    with pytest.raises(Exception):  # the store has no SAMN5 yet
        register_genomes(warehouse, requests, base, str(scratch / "run"), root=root)
    (scratch / "remote" / "SAMN5.fa.gz").write_bytes(b"late")
    again = register_genomes(warehouse, requests, base, str(scratch / "run"), root=root)
    assert {r.sample_accession: r.md5 for r in again.registry.collect()} == {
        "SAMN3": hashlib.md5(b"SAMN3").hexdigest(), "SAMN5": hashlib.md5(b"late").hexdigest()}
    assert (local / "SAMN5.fa.gz").read_bytes() == b"late"


def test_strict_mode_fails_before_writing(spark, scratch):
    local, base = make_store(scratch)
    warehouse = Warehouse(spark, f"reg_{uuid.uuid4().hex[:8]}", str(scratch / "wh"))
    requests = spark.createDataFrame([(1, "SAMN3"), (2, "ERR1")],
                                     "request_id bigint, sample_accession string")
    with pytest.raises(registry.InvalidAccessions):
        register_genomes(warehouse, requests, base, str(scratch / "run"), root=str(scratch),
                         strict=True)
    assert not (local / "SAMN3.fa.gz").exists() and not warehouse.exists("genomes")


def sqlite_file(tmp, statements):
    path = str(tmp / "db.sqlite")
    with sqlite3.connect(path) as con:
        for statement in statements:
            con.execute(statement)
    return path


def test_sqlite_scan_in_several_partitions_with_gaps(spark, scratch):
    rows = ", ".join(f"('S{i}', {i}.5, 'x''{i}')" for i in range(100))
    path = sqlite_file(scratch, ["CREATE TABLE t (sample_accession TEXT, v REAL, s TEXT)",
                                 f"INSERT INTO t VALUES {rows}, (NULL, NULL, NULL)",
                                 "DELETE FROM t WHERE rowid % 7 = 0"])
    frame = read_sqlite(spark, path, "t", partitions=4)
    assert frame.rdd.getNumPartitions() == 4
    assert frame.columns == ["sample_accession", "v", "s"]
    got = frame.collect()
    assert len(got) == 101 - 101 // 7 and any(r.sample_accession is None for r in got)


def test_sqlite_empty_and_without_rowid(spark, scratch):
    path = sqlite_file(scratch, ["CREATE TABLE e (a TEXT)",
                                 "CREATE TABLE w (k TEXT PRIMARY KEY, n INTEGER) WITHOUT ROWID",
                                 "INSERT INTO w VALUES ('a', 1), ('b', 2)"])
    assert read_sqlite(spark, path, "e").count() == 0
    assert sorted(r.n for r in read_sqlite(spark, path, "w").collect()) == [1, 2]


def test_sqlite_type_mismatch_fails(spark, scratch):
    path = sqlite_file(scratch, ["CREATE TABLE t (n INTEGER)", "INSERT INTO t VALUES (1), ('x')"])
    with pytest.raises(Exception, match="contradicts") as failure:
        read_sqlite(spark, path, "t").collect()
    assert SQLiteTypeError.__name__ in str(failure.value)


def test_request_status(spark):
    stored = {"SAMN1.fa.gz": b"one", "SAMN5.fa.gz": b"five", "SAMN6.fa.gz": b"six",
              "SAMN7.fa.gz": b"", "SAMN8.fa.gz.part": b"x"}
    files = listing(spark, stored)
    regs = spark.createDataFrame(
        [("SAMN1", "p", hashlib.md5(b"one").hexdigest()), ("SAMN5", "p", "old")],
        "sample_accession string, file_path string, md5 string")
    requests = spark.createDataFrame(
        [("SAMN1",), ("SAMN1",), ("SAMN5",), ("SAMN2",), ("ERR1",), (None,), ("SAMN7",),
         ("SAMN6",), ("SAMN8",)], "sample_accession string")
    got = {r.sample_accession: r.status
           for r in registry.request_status(requests, files, regs).collect()}
    assert got == {"SAMN1": "registered", "SAMN5": "stale", "SAMN2": "pending",
                   "ERR1": "rejected", None: "rejected", "SAMN7": "pending",
                   "SAMN6": "unregistered", "SAMN8": "pending"}


def test_accession_check_agrees_with_the_plain_rule(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    # Made-up ids: random text around the 'sam' prefix, with odd letters and spacing.
    prefix = st.sampled_from(["sam", "SAM", "SaM", "sAm", " sam", "\tSAM", "ＳＡＭ", "sa", "",
                              "İsam", "ſam", "SRR", "ERR"])
    tail = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)
    ids = st.lists(st.one_of(st.none(), st.builds(lambda p, t: p + t, prefix, tail)),
                   min_size=1, max_size=60)

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(ids)
    def agree(values):
        frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)],
                                      "request_id bigint, sample_accession string")
        got = {r.request_id: r.valid for r in registry.check_accessions(frame).collect()}
        for i, value in enumerate(values):
            expected = value is not None and value.lower().startswith("sam")
            assert got[i] == expected, repr(value)
            if value is not None and len(value) > 3:
                assert got[i] == (value[:3].lower() == "sam"), repr(value)

    agree()


def test_upsert_agrees_with_a_dictionary_model(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    keys = st.sampled_from(["SAMN1", "SAMN2", "SAMN3", "samn1", "SAMN1 "])
    values = st.one_of(st.none(), st.sampled_from(["a", "b", "c", ""]))
    registries = st.dictionaries(keys, st.tuples(values, values), max_size=5)
    batches = st.lists(st.tuples(keys, values, values), max_size=8)

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(registries, batches, st.randoms())
    def agree(old, batch, rng):
        order = list(range(len(batch)))
        rng.shuffle(order)
        rows = [(k, p, m, seq) for (k, p, m), seq in zip(batch, order)]
        schema = "sample_accession string, file_path string, md5 string"
        registry_frame = spark.createDataFrame([(k, p, m) for k, (p, m) in old.items()], schema)
        batch_frame = spark.createDataFrame(rows, schema + ", seq bigint")
        expected = dict(old)
        for key, path, md5, _ in sorted(rows, key=lambda r: r[3]):
            expected[key] = (path, md5)
        once = registry.upsert_registry(registry_frame, batch_frame, "seq").collect()
        assert multiset(once) == multiset([(k, p, m) for k, (p, m) in expected.items()])
        twice = registry.upsert_registry(spark.createDataFrame(once, schema), batch_frame, "seq")
        assert multiset(twice.collect()) == multiset(once)

    agree()
