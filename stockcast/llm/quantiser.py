"""An inverted file with product-quantised residuals (IVF-PQ) for unit vectors (Jégou, Douze and Schmid, 2011)."""

from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 8
CODEBOOK_SIZE = 256

_ITERATIONS = 8
_ROWS_PER_CENTRE = 40
_BLOCK_VALUES = 1 << 21
_CALIBRATION_PAIRS = 5_000


@dataclass(frozen=True)
class Quantiser:
    """Coarse ``centroids``, one residual codebook per subspace, and the probing parameters.

    ``radius`` is the distance between unit vectors at the cosine threshold. A query probes every list whose
    centroid is at most ``slack`` farther, in squared distance, than the nearest centroid, and every list whose
    centroid lies within twice the radius. The number of probes therefore adapts to local density.
    """

    centroids: np.ndarray
    codebooks: np.ndarray
    radius: float
    slack: float

    def fitted(self, unit_vectors: np.ndarray) -> np.ndarray:
        return pad_or_truncate(unit_vectors, self.centroids.shape[1])

    def lists(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's assigned inverted list and a boolean mask of the lists it probes."""
        distances = squared_distances(points, self.centroids)
        probe_thresholds = np.maximum(
            distances.min(axis=1, keepdims=True) + self.slack, (2 * self.radius) ** 2
        )
        return distances.argmin(axis=1), distances <= probe_thresholds

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's residual codes (one byte per subspace) and its reconstruction error."""
        residuals = points - self.centroids[list_ids]
        codes = [
            find_nearest_centres(subvectors, codebook)
            for subvectors, codebook in zip(_split_subspaces(residuals), self.codebooks)
        ]
        reconstructed = np.hstack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes)]
        )
        return np.stack(codes, axis=1).astype(np.uint8), np.linalg.norm(
            residuals - reconstructed, axis=1
        )

    def tables(self, queries: np.ndarray, list_id: int) -> list[np.ndarray]:
        """Build per-subspace lookup tables of squared distances from codewords to unquantised query residuals."""
        subspaces = _split_subspaces(queries - self.centroids[list_id])
        return [
            squared_distances(codebook, subvectors)
            for subvectors, codebook in zip(subspaces, self.codebooks)
        ]


def compute_asymmetric_distances(
    tables: list[np.ndarray], codes: np.ndarray
) -> np.ndarray:
    """Return asymmetric squared distances, with one row per encoded point and one column per query."""
    distances = tables[0][codes[:, 0]]
    for table, code in zip(tables[1:], codes.T[1:]):
        distances += table[code]
    return distances


def fit_quantiser(
    sample: np.ndarray, n_lists: int, min_cosine: float, recall: float
) -> Quantiser:
    """Fit a quantiser on sampled unit vectors, calibrated to reach ``recall`` for pairs at the cosine threshold."""
    rng = np.random.default_rng(0)
    radius = float(np.sqrt(2 - 2 * min_cosine))
    points = pad_or_truncate(
        sample, -(-sample.shape[1] // SUBSPACE_WIDTH) * SUBSPACE_WIDTH
    )
    # Centroids closer than the radius would only split a near-duplicate cluster into lists that all probe each other.
    centroids = _refine_centres(
        points, _prune_close_centres(_fit_k_means(points, n_lists, rng), radius), 2
    )
    residuals = points - centroids[find_nearest_centres(points, centroids)]
    codebooks = np.stack(
        [
            _fit_k_means(subvectors, CODEBOOK_SIZE, rng)
            for subvectors in _split_subspaces(residuals)
        ]
    )
    return Quantiser(
        centroids,
        codebooks,
        radius,
        _calibrate_probe_slack(points, centroids, min_cosine, recall, rng),
    )


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale losslessly by powers of two to avoid overflow and underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def pad_or_truncate(unit_vectors: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``width``. Neither operation increases pairwise distances."""
    return np.pad(
        unit_vectors[:, :width], ((0, 0), (0, max(width - unit_vectors.shape[1], 0)))
    ).astype(np.float32)


def squared_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    distances = (-2 * rows) @ columns.T
    distances += (rows**2).sum(axis=1)[:, None]
    distances += (columns**2).sum(axis=1)
    return distances


def find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    blocks = np.array_split(points, 1 + len(points) * len(centres) // _BLOCK_VALUES)
    return np.concatenate(
        [squared_distances(block, centres).argmin(axis=1) for block in blocks]
    )


def _split_subspaces(points: np.ndarray) -> list[np.ndarray]:
    return np.split(points, points.shape[1] // SUBSPACE_WIDTH, axis=1)


def _fit_k_means(
    points: np.ndarray, n_centres: int, rng: np.random.Generator
) -> np.ndarray:
    points = points[rng.permutation(len(points))[: n_centres * _ROWS_PER_CENTRE]]
    return _refine_centres(points, points[:n_centres], _ITERATIONS)


def _refine_centres(
    points: np.ndarray, centres: np.ndarray, iterations: int
) -> np.ndarray:
    for _ in range(iterations):
        assignments = find_nearest_centres(points, centres)
        cluster_sizes = np.bincount(assignments, minlength=len(centres))[:, None]
        sums = np.stack(
            [np.bincount(assignments, column, len(centres)) for column in points.T],
            axis=1,
        )
        centres = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centres
        ).astype(np.float32)
    return centres


def _prune_close_centres(centres: np.ndarray, radius: float) -> np.ndarray:
    keep_mask = np.ones(len(centres), bool)
    for index, centre in enumerate(centres):
        if keep_mask[index]:
            keep_mask[index + 1 :] &= ((centres[index + 1 :] - centre) ** 2).sum(
                axis=1
            ) > radius**2
    return centres[keep_mask]


def _calibrate_probe_slack(
    points: np.ndarray,
    centroids: np.ndarray,
    min_cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> float:
    """Estimate the slack for ``recall`` by rotating points by the threshold angle in directions sampled from the data."""
    queries, targets, origins = (
        points[rng.integers(len(points), size=_CALIBRATION_PAIRS)] for _ in range(3)
    )
    tangents = targets - origins
    tangents -= queries * (tangents * queries).sum(axis=1, keepdims=True)
    tangents /= np.maximum(np.linalg.norm(tangents, axis=1, keepdims=True), 1e-12)
    neighbours = (
        min_cosine * queries + np.sqrt(1 - min_cosine**2) * tangents
    ).astype(np.float32)
    query_list_distances, neighbour_list_distances = (
        ((queries - centroids[find_nearest_centres(vectors, centroids)]) ** 2).sum(
            axis=1
        )
        for vectors in (queries, neighbours)
    )
    return float(
        max(np.quantile(neighbour_list_distances - query_list_distances, recall), 0.0)
    )
