"""Brute-force reference implementation of the six model metrics."""

import numpy as np
import pandas as pd


def metrics_by_hand(scored: pd.DataFrame) -> dict[str, float | None]:
    tipped = scored.tip_given.to_numpy() == 1
    probability = scored.tip_probability.to_numpy()
    predicted = probability >= 0.5
    true_positives = (predicted & tipped).sum()
    pair_signs = np.sign(np.subtract.outer(probability[tipped], probability[~tipped]))
    errors = (scored.predicted_log_tip - scored.log_tip_amount).to_numpy()[tipped]
    return {
        "roc_auc": (pair_signs.mean() + 1) / 2 if pair_signs.size else None,
        "precision_at_0_5": true_positives / max(predicted.sum(), 1),
        "recall_at_0_5": true_positives / max(tipped.sum(), 1),
        "f1_at_0_5": 2 * true_positives / max(predicted.sum() + tipped.sum(), 1),
        "rmse_log_tip": np.sqrt(np.mean(errors**2)) if errors.size else None,
        "mae_log_tip": np.abs(errors).mean() if errors.size else None,
    }
