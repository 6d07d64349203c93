"""Python and NumPy reference implementations of the library's Spark computations."""

from collections.abc import Iterable
from operator import itemgetter

import numpy as np
import pandas as pd

from tests.building import STORE_IDS
from tillhouse.schemas import SOURCE_COLUMNS


def expected_silver_rows(feed: Iterable[dict]) -> list[dict]:
    """Return the expected silver rows for a feed, sorted by event id."""
    valid_by_id = {}
    for row in sorted(feed, key=itemgetter("file_hour")):
        has_valid_price = row["price_paid_kop"] >= 0
        if (
            has_valid_price
            and row["product_id"] is not None
            and row["store_id"] in STORE_IDS
        ):
            valid_by_id.setdefault(row["event_id"], row)
    cancelled_ids = {
        row["ref_event_id"]
        for row in valid_by_id.values()
        if row["operation_type"] == "CANCEL"
    }
    return [
        {name: row[name] for name in SOURCE_COLUMNS}
        | {
            "is_cancelled": event_id in cancelled_ids,
            "event_date": row["event_ts"].date(),
        }
        for event_id, row in sorted(valid_by_id.items())
        if row["operation_type"] != "CANCEL"
    ]


def design_matrix(pdf: pd.DataFrame, terms: pd.DataFrame) -> np.ndarray:
    """Build a design matrix with one column per ``feature`` and ``level`` pair in ``terms``."""

    def encode_term(feature: str, level: str | None) -> np.ndarray:
        if feature == "intercept":
            return np.ones(len(pdf))
        if pdf[feature].dtype == object:
            return np.array([value == level for value in pdf[feature]], float)
        return pdf[feature].fillna(0).to_numpy(float)

    return np.column_stack(
        [encode_term(*term) for term in zip(terms.feature, terms.level, strict=True)]
    )


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    score_diffs = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def standardize(points: np.ndarray) -> np.ndarray:
    """Scale each column to zero mean and unit sample standard deviation."""
    return (points - points.mean(axis=0)) / points.std(axis=0, ddof=1)


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between two sets of points."""
    return ((points[:, None] - other_points[None]) ** 2).sum(axis=2)


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    """Compute the mean silhouette coefficient using squared Euclidean distance."""
    scores = []
    for distances, label in zip(squared_distances(points, points), labels, strict=True):
        num_peers = (labels == label).sum() - 1
        intra_dist = distances[labels == label].sum() / max(num_peers, 1)
        inter_dist = min(
            distances[labels == other].mean() for other in set(labels) - {label}
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist) if num_peers else 0
        )
    return np.mean(scores)
