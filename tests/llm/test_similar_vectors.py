import numpy as np
import pytest

from tests.expectations import to_sorted_tuples
from tests.llm.texts import brute_force_components
from ticketmill.llm import queries
from ticketmill.llm.corpus import read_table
from ticketmill.llm.projections import ProjectionConfig
from ticketmill.llm.similar_vectors import find_similar_vector_groups

SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_groups(vectors):
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)
    roots = brute_force_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in roots.items()
    ]


def table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)


def test_matches_brute_force_on_sample_data(spark, sample):
    vectors = [
        row[1] for row in to_sorted_tuples(read_table(spark, sample, "embeddings"))
    ]
    assert to_sorted_tuples(
        queries.similar_vectors(spark, sample)
    ) == brute_force_groups(np.array(vectors))


def test_large_cluster_with_small_cells_counts_each_link_once(spark, as_if_huge):
    rng = np.random.default_rng(0)
    background = rng.normal(size=(200, 24))
    cluster = background[0] + rng.normal(size=(150, 24)) * rng.uniform(
        0.05, 0.35, (150, 1)
    )
    vectors = rng.permutation(
        np.vstack([background, cluster, 3 * background[:20], [cluster[0]] * 60])
    )
    groups = find_similar_vector_groups(
        table(spark, vectors), recall=1 - 1e-7, cell_size=30
    )
    assert to_sorted_tuples(groups) == brute_force_groups(vectors)


@pytest.mark.parametrize(
    ("cosine", "least", "most"), [(0.9501, 0.9, 0.99), (0.9499, 0, 0)]
)
def test_recall_at_threshold_matches_calibration(spark, cosine, least, most):
    rng = np.random.default_rng(1)
    anchors = normalize_vectors(rng.normal(size=(1500, 48)))
    noise = rng.normal(size=(1500, 48))
    orthogonal = normalize_vectors(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    vectors = np.vstack(
        [anchors, cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal]
    )
    groups = find_similar_vector_groups(
        table(spark, vectors), recall=0.92, cell_size=200
    )
    assert least <= groups.filter("n_links > 0").count() / len(vectors) <= most


def test_collision_counts_prune_most_candidate_pairs():
    vectors = normalize_vectors(np.random.default_rng(2).normal(size=(500, 64)))
    projections = ProjectionConfig.calibrated(0.95, 0.999, 32, cells=1)
    windows = projections.windows(projections.positions(vectors))
    counts = windows.collisions(slice(0, 500), slice(0, 500))
    assert (counts == counts.T).all() and (counts.diagonal() == 32).all()
    assert np.triu(counts >= projections.min_collisions, 1).sum() < 50


@pytest.mark.parametrize("cosine", [0.5, 0.95, 0.9999, 1])
def test_quantized_positions_preserve_all_collisions(cosine):
    rng = np.random.default_rng(3)
    vectors = normalize_vectors(
        1 + rng.normal(size=(200, 16)) * rng.uniform(0, 1, (200, 1)) ** 4
    )
    projections = ProjectionConfig.calibrated(cosine, 0.999, 32, cells=1)
    projected = vectors @ projections._directions(16, 32, 1)
    exact_counts = (np.abs(projected[:, None] - projected) <= projections.reach).sum(
        axis=2
    )
    windows = projections.windows(projections.positions(vectors))
    assert (windows.collisions(slice(0, 200), slice(0, 200)) >= exact_counts).all()


@pytest.mark.parametrize("sign_bits", [1, 8, 9, 20, 33])
def test_cell_numbers_uniquely_identify_cells(sign_bits):
    vectors = normalize_vectors(
        1 + 0.2 * np.random.default_rng(4).normal(size=(60, 16))
    )
    projections = ProjectionConfig.calibrated(0.95, 0.9, 32, cells=2**sign_bits)
    cells = projections.cells(vectors)
    by_cut = cells.reshape(60, projections.cuts, -1)
    cell_ids = projections.cell_numbers(cells)
    assert (
        (cell_ids[:, None] == cell_ids) == (by_cut[:, None] == by_cut).all(axis=3)
    ).all()


def test_handles_multibyte_cell_keys(spark):
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(30, 24)), 10, axis=0) + 0.2 * rng.normal(
        size=(300, 24)
    )
    groups = find_similar_vector_groups(
        table(spark, vectors), recall=1 - 1e-5, cell_size=1
    )
    assert to_sorted_tuples(groups) == brute_force_groups(vectors)


def test_handles_edge_cases_and_empty_input(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    valid = [
        [1.0, 1.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0, 1.0],
        [-1.0, -1.0],
    ]
    rows = [*enumerate(valid + invalid), (0, valid[0]), (None, valid[0])]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "0 digest", "0 cells", "0 kept"
    )
    assert to_sorted_tuples(find_similar_vector_groups(vectors)) == [
        *[(vec_id, 2, 0, vec_id == 0) for vec_id in range(3)],
        *[(vec_id, 0, vec_id, True) for vec_id in range(3, 17)],
    ]
    assert find_similar_vector_groups(vectors.filter("false")).isEmpty()
