import math

import numpy as np
import pyarrow as pa

from stockcast.llm.embedding_dedup import SearchConfig, find_near_duplicate_vectors
from stockcast.llm.quantiser import (
    fit_quantiser,
    compute_asymmetric_distances,
    normalise_vectors,
)
from stockcast.llm.queries import embedding_components, read_table
from tests.builders import collect_sorted
from tests.llm.corpus import reference_connected_components, with_colliding_columns


def generate_neighbours(vectors, similarity, rng):
    """Generate a neighbour for each unit vector with exactly the given cosine similarity."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalise_vectors(
        orthogonal - vectors * np.vecdot(orthogonal, vectors)[:, None]
    )
    return similarity * vectors + math.sqrt(1 - similarity**2) * orthogonal


def reference_adjacency_matrix(vectors):
    unit_vectors = normalise_vectors(vectors)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def create_embeddings_df(spark, rows, element_type=pa.float32()):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(element_type)),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def test_asymmetric_distances_are_within_quantisation_error():
    points = normalise_vectors(np.random.default_rng(0).normal(size=(1500, 20)))
    quantiser = fit_quantiser(points, 4, 0.95, 0.99)
    transformed = quantiser.fitted(points)
    list_ids, probe_mask = quantiser.lists(transformed)
    codes, errors = quantiser.encode(transformed, list_ids)
    in_first_list = list_ids == 0
    estimated = np.sqrt(
        compute_asymmetric_distances(
            quantiser.tables(transformed[:50], 0), codes[in_first_list]
        ).clip(0)
    )
    exact = np.linalg.norm(points[in_first_list, None] - points[:50], axis=2)
    assert (np.abs(estimated - exact) <= errors[in_first_list, None] + 1e-3).all()
    assert (
        errors.mean() < 0.5
        and probe_mask[np.arange(len(points)), list_ids].all()
        and not probe_mask.all()
    )


def test_recall_against_brute_force_with_dense_cluster_and_small_blocks(spark):
    rng = np.random.default_rng(1)
    base = normalise_vectors(rng.normal(size=(1200, 64)))
    dense_cluster = [
        generate_neighbours(np.tile(base[-1], (500, 1)), similarity, rng)
        for similarity in (0.998, 0.975)
    ]
    vector_groups = [
        base,
        generate_neighbours(base[:400], 0.951, rng),
        generate_neighbours(base[400:600], 0.949, rng),
        *dense_cluster,
        base[[0] * 5 + [700]],
    ]
    vectors = (np.concatenate(vector_groups) * 3).astype(np.float32)
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, list(enumerate(vectors))),
        SearchConfig(block_values=64 * 600),
    )
    _, n_links, components, is_kept = map(np.array, zip(*collect_sorted(result_df)))

    adjacency = reference_adjacency_matrix(vectors)
    expected = np.array(
        reference_connected_components(
            len(vectors), zip(*np.nonzero(np.triu(adjacency)))
        )
    )
    assert (
        n_links <= adjacency.sum(axis=1)
    ).all() and n_links.sum() >= 0.999 * adjacency.sum()
    assert (components[1200:1600] == np.arange(400)).mean() >= 0.97
    assert (expected[components] == expected).all()
    assert (is_kept == (components == np.arange(len(vectors)))).all()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
    ]
    rows += [
        (30, [1.0, 2.0, 0.0]),
        (31, [1.0] * 12),
        (32, [1.0] * 11 + [1.1]),
        (33, [-1.0, -2.0]),
        (None, None),
    ]
    result_df = find_near_duplicate_vectors(
        with_colliding_columns(
            create_embeddings_df(spark, rows, pa.float64()), "n_links", "vector"
        )
    )
    assert collect_sorted(result_df) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *[(20, 3, 20, True), (20, 3, 20, True), (21, 3, 20, False), (30, 0, 30, True)],
        *[
            (31, 1, 31, True),
            (32, 1, 31, False),
            (33, 0, 33, True),
            (None, 0, None, False),
            (None, 3, 20, False),
        ],
    ]


def test_empty_table(spark):
    assert find_near_duplicate_vectors(create_embeddings_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_dir):
    ids, vectors = zip(
        *collect_sorted(
            read_table(spark, small_dir, "embeddings").select("vec_id", "embedding")
        )
    )
    adjacency = reference_adjacency_matrix(np.array(vectors))
    roots = reference_connected_components(len(ids), zip(*np.nonzero(adjacency)))
    expected = [
        (vec_id, n_links, ids[root], vec_id == ids[root])
        for vec_id, n_links, root in zip(ids, adjacency.sum(axis=1), roots)
    ]
    assert collect_sorted(embedding_components(spark, small_dir)) == expected
