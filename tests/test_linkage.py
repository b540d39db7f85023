import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise, product

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_matches_sql,
    parse_datetime,
    configured,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
    write_database,
)
from wardloom.operators import similarity
from wardloom.operators.graphs import connected_components, find_nearest_sources
from wardloom.operators.temporal import build_overlap_hubs
from wardloom.plans.linkage.duplicates import similar_patient_pairs
from wardloom.plans.linkage.networks import doctor_referral_rank, room_contact_hops
from wardloom.sql import get_equivalent_sql


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        previous, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
    return row[-1]


def reference_similar_pairs(rows, max_edits):
    blocks = defaultdict(list)
    for key, block, text in sorted(rows):
        blocks[block].append((key, text))
    pairs = (
        (a, b, edit_distance(x, y))
        for members in blocks.values()
        for (a, x), (b, y) in combinations(members, 2)
    )
    return sorted(pair for pair in pairs if pair[2] <= max_edits)


@pytest.mark.parametrize(
    ("max_edits", "crowded_above"), [(2, 10**6), (2, 0), (2, 4), (1, 4), (3, 8)]
)
def test_finds_all_similar_pairs_with_any_mix_of_candidate_filters(
    spark, monkeypatch, max_edits, crowded_above
):
    monkeypatch.setattr(similarity, "_TILE_ROWS", 3)
    rng = random.Random(5)
    texts = [
        "".join(letters) for size in range(5) for letters in product("a😀", repeat=size)
    ] + ["ana paz"] * 11
    for _ in range(200):
        text = rng.choice(["ana paz", "ñuño de la peña"])
        for _ in range(rng.randrange(4)):
            edit_pos = rng.randrange(len(text) + 1)
            text = (
                text[:edit_pos]
                + rng.choice(["", "a", "😀", "n"])
                + text[edit_pos + rng.randrange(2) :]
            )
        texts.append(text)
    rows = [(key, key % 7 == 0, text) for key, text in enumerate(texts)]
    pairs = similarity.find_similar_pairs(
        create_df(spark, "id bigint, block boolean, text string", rows),
        max_edits,
        crowded_above=crowded_above,
    )
    assert collect_sorted_rows(pairs) == reference_similar_pairs(rows, max_edits)


@pytest.mark.parametrize("database", ["hospital", "awkward", "empty"])
def test_similar_patient_pairs_match_brute_force(spark, as_if_huge, request, database):
    source = request.getfixturevalue(database)
    patients = (
        connect_duckdb(source)
        .sql("SELECT patient_id, birth_date, first_name, last_name FROM patients")
        .fetchall()
    )
    rows = [
        (key, dob, f"{first.strip(' ').lower()} {last.strip(' ').lower()}")
        for key, dob, first, last in patients
    ]
    assert collect_sorted_rows(
        similar_patient_pairs(spark, source)
    ) == reference_similar_pairs(rows, 2)


def test_connected_components_on_long_chain_and_large_star(spark):
    chain = list(pairwise(range(200)))
    star = [(9999, leaf) for leaf in range(1000, 1100)]
    components = connected_components(
        create_df(spark, "a bigint, b bigint", [*chain, *star, (500, 500), (1, 0)])
    )
    assert Counter(collect_sorted_rows(components, "component", "size")) == {
        (0, 200): 200,
        (1000, 101): 101,
    }


def test_overlap_hubs_encode_exact_overlaps_in_fewer_rows_than_pairs(spark, as_if_huge):
    rng = random.Random(11)
    intervals = [
        (rng.choice([1, 1, 2]), n, n, start, start + rng.choice([1, 2, 3, 40, 500]))
        for n in range(600)
        for start in [rng.randrange(400)]
    ]
    intervals_df = create_df(
        spark, "key int, owner int, id int, start int, end int", intervals
    )
    rows = build_overlap_hubs(intervals_df, "key", "owner").collect()
    hubs = defaultdict(set)
    for row in rows:
        hubs[row.key, row.level, row.block].add((row.owner, row.is_core))
    linked = {
        (a, b)
        for hub in hubs.values()
        for (a, x), (b, y) in combinations(sorted(hub), 2)
        if a != b and (x or y)
    }
    overlapping = {
        (a[1], b[1])
        for a, b in combinations(intervals, 2)
        if a[0] == b[0] and a[3] < b[4] and b[3] < a[4]
    }
    assert linked == overlapping
    assert len(rows) < len(overlapping) / 3


def test_contact_hops_traverse_chain_and_break_ties_by_lowest_source_id(
    spark, tmp_path
):
    def make_admission(patient_id, start_day, duration_days, diagnosis=""):
        start = parse_datetime("2023-01-01") + timedelta(days=start_day)
        return (
            patient_id,
            start,
            start + timedelta(days=duration_days),
            diagnosis,
            patient_id,
            1,
            1,
        )

    chain = [
        make_admission(20 - n, 2 * n, 3, "AISLAMIENTO" if n in (0, 8) else "")
        for n in range(9)
    ]
    source = write_database(
        tmp_path,
        admissions=[
            *chain,
            make_admission(1, 19, 5),
            make_admission(2, 1, 0),
            make_admission(3, 99, 0, "aislamiento"),
        ],
    )
    result = room_contact_hops(spark, source)
    assert_matches_sql(result, source, get_equivalent_sql(room_contact_hops))
    assert {(16, 4, 12), (17, 3, 20), (3, 0, 3)} < set(
        collect_sorted_rows(result)
    ) and result.count() == 10


@pytest.mark.parametrize(
    ("database", "iterations"), [("hospital", 20), ("awkward", 3), ("empty", 1)]
)
def test_referral_rank_matches_reference_power_iteration(
    spark, request, database, iterations
):
    source = request.getfixturevalue(database)
    if database == "awkward":
        request.getfixturevalue("as_if_huge")
    doctors = [
        key
        for (key,) in connect_duckdb(source)
        .sql("SELECT doctor_id FROM doctors ORDER BY 1")
        .fetchall()
    ]
    paths = connect_duckdb(source).sql(
        """SELECT list(doctor_id ORDER BY date_time, appointment_id)
           FROM appointments SEMI JOIN doctors USING (doctor_id)
           WHERE status = 'Completada' GROUP BY patient_id"""
    )
    edges = [
        (a, b) for (path,) in paths.fetchall() for a, b in pairwise(path) if a != b
    ]
    out_degree = Counter(a for a, _ in edges)
    in_degree = Counter(b for _, b in edges)
    scores = {doctor: 1 / len(doctors) for doctor in doctors}
    for _ in range(iterations):
        dangling_mass = sum(
            scores[doctor] for doctor in doctors if not out_degree[doctor]
        )
        previous_scores, scores = scores, {
            doctor: (0.15 + 0.85 * dangling_mass) / len(doctors) for doctor in doctors
        }
        for a, b in edges:
            scores[b] += 0.85 * previous_scores[a] / out_degree[a]

    expected = [
        (
            doctor,
            pytest.approx(scores[doctor], rel=1e-9),
            in_degree[doctor],
            out_degree[doctor],
        )
        for doctor in doctors
    ]
    assert (
        collect_sorted_rows(doctor_referral_rank(spark, source, iterations=iterations))
        == expected
    )


def test_deletion_signatures_are_deduplicated_for_repeated_characters(spark):
    texts = create_df(
        spark, "text_id bigint, block int, text string", [(1, 1, "x" * 50)]
    )
    assert similarity.deletion_signatures(texts, 2).count() == 3


def test_nearest_source_checkpoint_rows_grow_linearly_with_chain_length(
    spark, tmp_path
):
    length = 16
    membership_rows = [
        (node + offset, node, True) for node in range(length) for offset in (0, 1)
    ]
    memberships = create_df(
        spark, "node bigint, hub int, is_core boolean", membership_rows
    )
    sources = spark.range(1).toDF("node")
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert collect_sorted_rows(
                find_nearest_sources(memberships, ["hub"], sources)
            ) == [(n, n, 0) for n in range(length + 1)]
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        <= 6 * length
    )
