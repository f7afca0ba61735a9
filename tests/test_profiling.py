from collections import Counter

from warehouse_examples import SOURCES, brute_force_wide, make_sources, multiset
from genomeframe.operators.profiling import (hot_join_keys, orphan_source_rows, sample_fan_out,
                                             source_key_profile)


def expected_profile(rows):
    keys = Counter(r[0] for r in rows)
    return (len(rows), keys.get(None, 0), len([k for k in keys if k is not None]),
            len([k for k, n in keys.items() if k is not None and n > 1]),
            len(rows) - len(set(rows)))


def test_key_profile_matches_counting_by_hand(spark):
    got = {r.table_name: tuple(r)[1:] for r in source_key_profile(make_sources(spark)).collect()}
    assert got == {name: expected_profile(rows) for name, (_, rows) in SOURCES.items()}


def test_key_profile_of_an_empty_table(spark):
    tables = dict(SOURCES)
    tables["checkm2"] = (SOURCES["checkm2"][0], [])
    got = {r.table_name: tuple(r)[1:] for r in source_key_profile(make_sources(spark, tables)).collect()}
    assert got["checkm2"] == (0, 0, 0, 0, 0)


def test_orphans_use_the_join_matching(spark):
    got = multiset(orphan_source_rows(make_sources(spark)).collect())
    left = {r[0] for r in SOURCES["assembly"][1]}
    expected = Counter()
    for name, (_, rows) in SOURCES.items():
        if name != "assembly":
            for key, n in Counter(r[0] for r in rows if r[0] not in left).items():
                expected[(name, key, n)] += 1
    assert got == expected


def test_fan_out_sums_to_the_wide_rows(spark):
    rows = sample_fan_out(make_sources(spark)).collect()
    assert sum(r.wide_rows for r in rows) == len(brute_force_wide())
    by_key = {r.sample_accession: r for r in rows}
    assert by_key[None].assembly_rows == 1 and by_key[None].stats_rows == 2
    assert by_key["SAMN1"].wide_rows == 2 * 1 * 1 * 2 * 2


def test_hot_join_keys_lists_the_largest_first(spark):
    rows = hot_join_keys(make_sources(spark), top=2).collect()
    sylph = [(r.sample_accession, r.rows) for r in rows if r.table_name == "sylph"]
    assert sorted(sylph, key=lambda r: -r[1]) == [("SAMN2", 3), ("SAMN1", 2)]
    assert all(len([r for r in rows if r.table_name == t]) <= 2 for t in SOURCES)


def test_orphans_take_one_shuffle_and_no_join(spark, capsys):
    orphan_source_rows(make_sources(spark)).explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and plan.count("Exchange") == 1
