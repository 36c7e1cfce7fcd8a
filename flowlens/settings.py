"""Task definitions and hyperparameters for the standard experiments."""

from dataclasses import dataclass
from fractions import Fraction

from flowlens.operators.features import ALL_MEASURES, TCP_FEATURES, FeatureSet


@dataclass(frozen=True)
class Task:
    """A classification task, defined by a feature set and a label column."""

    name: str
    feature_set: FeatureSet
    label: str

    @property
    def features(self) -> tuple[str, ...]:
        return self.feature_set.features


MALWARE_TASK = Task("malware", ALL_MEASURES, "malware")
TCP_MALWARE_TASK = Task("tcp_malware", TCP_FEATURES, "malware")
APP_TASK = Task("app", TCP_FEATURES, "app")

# Seeds for repeated holdout evaluation; single-holdout runs use the first.
HOLDOUT_SEEDS = tuple(range(20))
# Row positions for manual spot checks.
SPOT_CHECK_POSITIONS = (40, 86, 297, 135, 73)
# Maximum tree depths to sweep; None means unlimited.
DEPTH_LIMITS = (*range(1, 13), None)
# Maximum depth of the shallow, interpretable tree for each label.
EXPLANATORY_TREE_DEPTH = {"malware": 2, "app": 3}
# Cost-complexity pruning alphas to sweep, keyed by their value in thousandths.
PRUNING_ALPHAS = {
    alpha_milli: Fraction(alpha_milli, 1000) for alpha_milli in range(0, 200, 2)
}
# Pruning alpha for the tree that scores live traffic.
LIVE_ALPHA = PRUNING_ALPHAS[2]
# Quantile bin count for approximate trees. A node is split only if its misclassifications reach
# `BINNED_ERROR_FRACTION` of all training rows, so tree size does not grow with the archive.
TREE_BINS = 1024
BINNED_ERROR_FRACTION = 5e-5
# Number of cross-validation folds over the training set.
FOLDS = 5

# Default k for the k-NN detector, and the values of k to sweep.
NEIGHBORS = 5
NEIGHBOR_COUNTS = tuple(range(1, 52, 2))
# Feature pair and values of k used to compare decision boundaries.
BOUNDARY_FEATURES = ("port_a", "rel_start")
BOUNDARY_COUNTS = (*range(1, 60, 2), 60)
# Number of training flows to sample for manual inspection.
SAMPLE_ROWS = 60
