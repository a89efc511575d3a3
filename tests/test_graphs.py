"""Test connected components and the spatial jobs against brute-force reference implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from tallyhall import schemas
from tallyhall.core import joins
from tallyhall.operators import spatial
from tallyhall.operators.components import connected_components
from tallyhall.plans import audits, results
from tests.builders import CANDIDATES, make_df, make_vote, write_dataset
from tests.comparing import assert_rows_equal, rows_of

BLOCKS = {"C01": "gauche", "C02": "droite", "C03": "autre", "C99": "autre"}


def find_connected_components(edges):
    """Map each node to the smallest node in its component, propagating labels until convergence."""
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def haversine_km(point_a, point_b):
    (lon1, lat1), (lon2, lat2) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    h = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


@pytest.fixture(scope="module")
def centres():
    """Return synthetic commune centres: uniform, clustered, coincident, across the antimeridian and near a pole."""
    rng = random.Random(1)
    points = [(rng.uniform(2, 3), rng.uniform(46, 47)) for _ in range(120)]
    points += [(rng.gauss(2.5, 0.01), rng.gauss(46.5, 0.01)) for _ in range(40)] + [
        (0.0, 0.0)
    ] * 20
    points += [
        (179.99, 10.0),
        (-179.99, 10.0),
        (180.0, 10.05),
        (0.0, 89.97),
        (180.0, 89.97),
        (50.0, -30.0),
    ]
    return {f"{i:05d}": point for i, point in enumerate(points)}


@pytest.fixture(scope="module")
def register(centres):
    coordinates = {
        **centres,
        "off": (181.0, 0.0),
        "nan": (math.nan, 0.0),
        "half": (None, 1.0),
    }
    stale_entry = {"entry_no": -1, "code": "00000", "centre": (90.0, 0.0)}
    rows = [stale_entry, {"entry_no": -2, "code": "none"}]
    for entry_no, (code, (lon, lat)) in enumerate(coordinates.items()):
        rows.append(
            {
                "entry_no": entry_no,
                "code": code,
                "code_departement": "A",
                "centre": (lon, lat),
            }
        )
    return rows


@pytest.fixture
def dataset(tmp_path, register):
    """Return a factory that writes a dataset with the given tables plus the candidates and communes."""
    return lambda **tables: write_dataset(
        tmp_path, {"candidates": CANDIDATES, "communes": register, **tables}
    )


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = [
        *itertools.pairwise(chain),
        *((1500, leaf) for leaf in range(1400, 1600) if leaf != 1500),
    ]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)] * 2
    components_df = connected_components(
        make_df(spark, "a long, b long", [*edges, (9999, 9999), (None, 1)])
    )
    assert_rows_equal(components_df, find_connected_components(edges).items())


def test_identity_clusters(spark, dataset):
    rng = random.Random(3)
    identities = [
        (f"v{rng.randrange(80)}", f"vh_{rng.randrange(80)}") for _ in range(90)
    ]
    pairs = itertools.combinations(set(identities), 2)
    labels = find_connected_components(
        [(left[0], right[0]) for left, right in pairs if left[1] == right[1]]
    )
    id_counts = Counter(labels.values())
    voter_counts = Counter(
        {voter: labels.get(vote_id) for vote_id, voter in identities}.values()
    )
    missing_hashes = [("v1", None), ("lone", None), ("v2", ""), ("lone", "")]
    vote_rows = [
        make_vote(vote_id=vote_id, voter_hash=voter)
        for vote_id, voter in identities * 2 + missing_hashes
    ]
    vote_rows.append(
        make_vote(vote_id="rejected", voter_hash=identities[0][1], signature_ok=False)
    )
    clusters_df = audits.vote_identity_clusters(spark, dataset(votes=vote_rows))
    assert_rows_equal(
        clusters_df,
        [
            (a, label, id_counts[label], voter_counts[label])
            for a, label in labels.items()
        ],
    )


def test_neighbourhoods_include_each_neighbour_once_without_pairwise_expansion(
    spark, centres
):
    points_df = make_df(
        spark, schemas.struct(id=schemas.TEXT, at=schemas.POINT), centres.items()
    )
    neighbourhoods = spatial.find_neighbourhoods(points_df, "id", "at", 10.0)
    members = defaultdict(set)
    for point in neighbourhoods.points.collect():
        for group in (
            point.site,
            (point.site, point.site_size),
            (point.cell, point.cell_size),
        ):
            members[group].add(point.id)
    reach_rows = rows_of(neighbourhoods.reach, "site", "group", "size")
    actual = [
        (a, b)
        for site, group, size in reach_rows
        for a in members[site]
        for b in members[group, size]
    ]
    expected = [
        (a, b)
        for a in centres
        for b in centres
        if haversine_km(centres[a], centres[b]) <= 10
    ]
    assert sorted(actual) == expected and len(reach_rows) < len(expected) / 2


def test_block_strongholds(spark, centres, dataset):
    rng = random.Random(4)
    votes = [
        (city, rng.choice(["C01", "C01", "C02"]))
        for city in list(centres)[5:]
        for _ in range(2)
    ]
    vote_counts = Counter((city, BLOCKS[candidate]) for city, candidate in votes)
    leaders = {
        city: min(("droite", "gauche"), key=lambda block: -vote_counts[city, block])
        for city, _ in votes
    }
    same_leader_pairs = [
        (a, b) for a in leaders for b in leaders if leaders[a] == leaders[b]
    ]
    edges = [
        (a, b)
        for a, b in same_leader_pairs
        if haversine_km(centres[a], centres[b]) <= 10
    ]
    labels = find_connected_components(edges)
    sizes = Counter(labels.values())

    votes += [
        (city, "C01") for city in ("off", "nan", "half", "none", "unlisted", "", None)
    ]
    votes += [("00000", "C99")]
    dataset_dir = dataset(
        votes=[
            make_vote(city_code=city, candidate_id=candidate)
            for city, candidate in votes
        ]
    )
    expected = [
        (city, leaders[city], label, sizes[label]) for city, label in labels.items()
    ]
    assert_rows_equal(results.block_strongholds(spark, dataset_dir), expected)


def test_smoothed_shares(spark, centres, dataset):
    rng = random.Random(5)
    cities = [*rng.sample(list(centres), 60), "unlisted", "off"]
    stored_rows = [
        (city, "", candidate, rng.choice([None, -3, 0, 1, 8]))
        for city in cities
        for candidate in BLOCKS
    ]
    vote_counts = Counter()
    blocks = set(BLOCKS.values())
    for city, _, candidate, count in stored_rows:
        vote_counts[city, BLOCKS[candidate]] += max(count or 0, 0)
    national = {
        block: sum(vote_counts[city, block] for city in cities) / vote_counts.total()
        for block in blocks
    }
    neighbours = {
        a: [b for b in centres if a != b and haversine_km(centres[a], centres[b]) <= 10]
        for a in centres
    }

    shares = {(city, block): national[block] for city in centres for block in blocks}
    for _ in range(10):
        previous_shares = dict(shares)
        for city, block in shares:
            prior_shares = [
                previous_shares[neighbour, block] for neighbour in neighbours[city]
            ] or [national[block]]
            total_weight = sum(vote_counts[city, b] for b in blocks) + 5
            shares[city, block] = (
                vote_counts[city, block] + 5 * sum(prior_shares) / len(prior_shares)
            ) / total_weight

    smoothed_df = results.smoothed_commune_shares(
        spark, dataset(stored_city_minute=stored_rows)
    )
    assert_rows_equal(
        smoothed_df, [(*key, vote_counts[key], share) for key, share in shares.items()]
    )


def test_smoothed_shares_are_empty_without_votes(spark, dataset):
    stored_rows = [("00001", "", "C01", 0), ("00002", "", "C01", -4)]
    assert results.smoothed_commune_shares(
        spark, dataset(stored_city_minute=stored_rows)
    ).isEmpty()


def contains(ring, x, y):
    edges = zip(ring, ring[1:] + ring[:1])
    straddling_edges = [
        (*start, *end) for start, end in edges if (start[1] > y) != (end[1] > y)
    ]
    crossings = [
        x1 + (y - y1) * (x2 - x1) / (y2 - y1) for x1, y1, x2, y2 in straddling_edges
    ]
    return sum(x < crossing for crossing in crossings) % 2 == 1


def test_outline_check(spark, centres, dataset):
    angles = [0.8 * math.pi * i for i in range(5)]
    star = [
        (2.5 + 0.5 * math.sin(angle), 46.5 + 0.5 * math.cos(angle)) for angle in angles
    ]
    rings = {
        "A": star,
        "B": [(2.0, 46.0), (2.6, 46.0), (2.6, 47.0), (2.0, 47.0), (2.0, 46.0)],
        None: [(-1e9, -1e9), (1e9, -1e9), (0.0, 5.0)],
    }
    invalid_points = [None, (math.nan, 1.0), (math.inf, 1.0), (None, 1.0)]
    features = [
        (n, code, None, ring[:2] + invalid_points + ring[2:])
        for n, (code, ring) in enumerate(rings.items())
    ]
    features += [
        (-1, "line", None, [(0.0, -90.0), (3.0, 90.0), *invalid_points]),
        (-2, "bare", None, None),
    ]
    stored_rows = [("none", "1", "C01", 2), ("none", "2", "C01", None)]

    expected = [(code, "A", None, "no_centre", 0) for code in ("nan", "half")]
    expected.append(("none", None, None, "no_centre", 2))
    for city, centre in {**centres, "off": (181.0, 0.0)}.items():
        containing_codes = [
            code for code, ring in rings.items() if contains(ring, *centre)
        ]
        status = (
            "off_map"
            if not containing_codes
            else "agrees" if containing_codes[0] == "A" else "differs"
        )
        expected.append((city, "A", next(iter(containing_codes), None), status, 0))
    assert {row[3] for row in expected} == {"no_centre", "off_map", "agrees", "differs"}
    dataset_dir = dataset(department_shapes=features, stored_city_minute=stored_rows)
    assert_rows_equal(results.commune_outline_check(spark, dataset_dir), expected)
