"""Business assumptions and model settings, with their defaults."""

from dataclasses import dataclass

# Default profit margin, prediction horizon, and train/test split fraction and seed.
PROFIT_MARGIN = 0.15
HORIZON_DAYS = 90
TRAIN_FRACTION = 0.8
SEED = 123
ROWS_PER_TASK = 100_000


def _validate_minimums(settings: object, **minimums: float) -> None:
    for name, minimum in minimums.items():
        if getattr(settings, name) < minimum:
            raise ValueError(f"{name} must be at least {minimum}")


@dataclass(frozen=True, kw_only=True)
class FormulaSettings:
    """Assumptions of the two lifetime value formulas.

    A household with at most ``churn_threshold`` baskets counts as churned. ``churn_epsilon`` is
    added to every churn rate, so that a group without churn still has a finite value.
    """

    margin: float = PROFIT_MARGIN
    lifetime_years: float = 5.0
    churn_threshold: int = 5
    churn_epsilon: float = 0.001


@dataclass(frozen=True, kw_only=True)
class ProbabilisticSettings:
    """Purchase and spend model penalties, plus the CLV horizon and monthly discount rate.

    The spend penalty depends on the currency unit; ``scale_money`` removes that dependence.
    """

    purchase_penalty: float = 0.15
    spend_penalty: float = 0.1
    scale_money: bool = False
    months: int = 3
    discount_rate: float = 0.01
    margin: float = PROFIT_MARGIN

    def __post_init__(self):
        _validate_minimums(self, months=1, purchase_penalty=0, spend_penalty=0)


@dataclass(frozen=True, kw_only=True)
class LearningSettings:
    """Boosted-tree hyperparameters and train/test split settings.

    The default model size was chosen by cross-validation; the tune command reruns it on your data.
    Split candidates are sampled per task, so ``rows_per_task`` affects the model as the seed does.
    """

    trees: int = 10
    depth: int = 3
    learning_rate: float = 0.3
    bins: int = 256
    train_share: float = TRAIN_FRACTION
    folds: int = 10
    seed: int = SEED
    rows_per_task: int = ROWS_PER_TASK

    def __post_init__(self):
        _validate_minimums(self, trees=1, depth=0, bins=2, folds=2, rows_per_task=1)
        if not 0 < self.train_share <= 1:
            raise ValueError("train_share must be above 0 and at most 1")


@dataclass(frozen=True, kw_only=True)
class CampaignSettings:
    """Prediction horizon, assumed revenue lift and number of top households to report."""

    horizon_days: int = HORIZON_DAYS
    lift: float = 0.10
    periods_per_year: float = 4.0
    top_households: int = 20

    def __post_init__(self):
        _validate_minimums(self, horizon_days=1, top_households=1)
