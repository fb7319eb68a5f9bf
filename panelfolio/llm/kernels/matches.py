"""The matches that a task finds for its queries."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

Matches = tuple[np.ndarray, np.ndarray]


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> Matches:
    """The ids and scores of the ``k`` highest scores. The smaller id wins a tie."""
    best = np.lexsort((~ids, scores))[::-1][:k]
    return ids[best], scores[best]


def match_table(
    query_ids: Sequence[int], found: Sequence[Matches], score_type: type
) -> pa.Table:
    """One row of ``query_id``, ``vec_id`` and ``score`` per match."""
    return pa.table(
        {
            "query_id": np.repeat(
                np.asarray(query_ids, np.int64), [len(ids) for ids, _ in found]
            ),
            "vec_id": np.concatenate(
                [np.empty(0, np.int64), *(ids for ids, _ in found)]
            ),
            "score": np.concatenate(
                [np.empty(0, score_type), *(scores for _, scores in found)]
            ),
        }
    )
