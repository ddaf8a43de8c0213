"""Executor-side block multiplication of the retailer-by-product matrix for the nearest-peer search."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Serialize this module with the task closure so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_PAIR = ["lower", "upper"]
TILE = [*BLOCK_PAIR, "band"]


@dataclass(frozen=True)
class Overlap:
    """Partial sums over a subset of products, with one block's retailers as rows and the other's as columns.

    Attributes:
        squares: the sum of squared units for each retailer in either block.
    """

    shared: pd.DataFrame
    dots: pd.DataFrame
    squares: pd.Series

    @classmethod
    def of(cls, tile: pd.DataFrame) -> "Overlap":
        row_idx, products = pd.factorize(tile["productsku"])

        def build_matrix(block_col: str) -> tuple[np.ndarray, np.ndarray]:
            in_block = (tile["block"] == tile[block_col]).to_numpy()
            col_idx, retailers = pd.factorize(
                tile["retailer"].to_numpy()[in_block], sort=True
            )
            units = np.zeros((len(products), len(retailers)))
            units[row_idx[in_block], col_idx] = tile["units"].to_numpy()[in_block]
            return retailers, units

        (retailers, left), (peers, right) = map(build_matrix, BLOCK_PAIR)
        shared = (left > 0).T.astype(np.float32) @ (right > 0).astype(np.float32)
        sums = (
            pd.DataFrame(values, retailers, peers, dtype=float)
            for values in (shared, left.T @ right)
        )
        return cls(
            *sums, (tile["units"] ** 2).groupby(tile["retailer"].to_numpy()).sum()
        )

    def plus(self, other: "Overlap") -> "Overlap":
        field_pairs = zip(vars(self).values(), vars(other).values())
        return Overlap(
            *(left.add(right, fill_value=0).fillna(0) for left, right in field_pairs)
        )

    def pairs(self) -> pd.DataFrame:
        """Return the unique retailer pairs that share a product, with the smaller ID as ``retailer``."""
        shared = self.shared.to_numpy()
        retailers = self.shared.index
        peers = self.shared.columns
        row_idx, col_idx = np.nonzero(
            np.triu(shared, 1) if retailers.equals(peers) else shared
        )
        min_ids, max_ids = np.sort([retailers[row_idx], peers[col_idx]], axis=0)
        counts = shared[row_idx, col_idx].astype(int)
        dots = self.dots.to_numpy()[row_idx, col_idx]
        return pd.DataFrame(
            {"retailer": min_ids, "peer": max_ids, "n_shared": counts, "dot": dots}
        )

    def closest_pairs(self, count: int) -> pd.DataFrame:
        """Return the :meth:`pairs` that rank in the top ``count`` by cosine similarity for either retailer."""
        pairs, norms = self.pairs(), np.sqrt(self.squares)
        similarities = pairs["dot"] / (
            pairs["retailer"].map(norms) * pairs["peer"].map(norms)
        )
        scored = pairs.assign(distance=-similarities.round(9))
        symmetric_pairs = pd.concat(
            [scored, scored.rename(columns={"retailer": "peer", "peer": "retailer"})]
        )
        closest = (
            symmetric_pairs.sort_values(["distance", "peer"], na_position="first")
            .groupby("retailer")
            .head(count)
        )
        return pairs.loc[closest.index.unique()]


def pairs_of_tile(tile: pd.DataFrame) -> pd.DataFrame:
    return Overlap.of(tile).pairs()


def closest_of_block_pairs(
    batches: Iterator[pd.DataFrame], count: int
) -> Iterator[pd.DataFrame]:
    """Yield the closest pairs per block pair, loading one tile at a time. Input must be sorted by ``TILE``."""
    chunks = (chunk for batch in batches for chunk in batch.groupby(TILE))
    tiles = (
        (key, pd.concat(pdf for _, pdf in group))
        for key, group in groupby(chunks, lambda chunk: chunk[0])
    )
    for _, bands in groupby(tiles, lambda tile: tile[0][: len(BLOCK_PAIR)]):
        yield reduce(Overlap.plus, (Overlap.of(pdf) for _, pdf in bands)).closest_pairs(
            count
        )
