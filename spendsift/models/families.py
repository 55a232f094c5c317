"""The three model families, with their default settings and hyperparameter grids."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

from spendsift.linalg.sharded import LabelledVectors
from spendsift.models.forest import (
    UNLIMITED_DEPTH,
    ForestModel,
    ForestSettings,
    fit_forests,
)
from spendsift.models.mlp import MlpModel, MlpSettings, fit_mlps
from spendsift.models.svm import SvmModel, SvmSettings, fit_svms

Settings = ForestSettings | SvmSettings | MlpSettings
Model = ForestModel | SvmModel | MlpModel


def build_param_grid(settings_type: type, **param_values: Sequence) -> list[Settings]:
    """Return settings for every combination of ``param_values``, using defaults for unspecified parameters."""
    return [
        settings_type(**dict(zip(param_values, values)))
        for values in product(*param_values.values())
    ]


@dataclass(frozen=True)
class ModelFamily:
    """A model type. ``fit`` trains several candidates at once and returns a model that predicts for each."""

    name: str
    settings_type: type
    model_type: type
    fit: Callable[[LabelledVectors, Sequence[Settings]], Model]
    grids: dict[str, list[Settings]]
    recommended: Settings

    def candidates(self, grid_name: str) -> list[Settings]:
        """Return the candidate settings in the named hyperparameter grid."""
        if grid_name not in self.grids:
            raise ValueError(
                f"Choose one grid for {self.name} from {list(self.grids)}, not {grid_name!r}"
            )
        return self.grids[grid_name]


RANDOM_FOREST = ModelFamily(
    "random_forest",
    ForestSettings,
    ForestModel,
    fit_forests,
    {
        "quick": build_param_grid(
            ForestSettings,
            trees=[200, 400],
            max_depth=[UNLIMITED_DEPTH, 30],
            min_leaf=[1, 2],
        ),
        "default": build_param_grid(
            ForestSettings,
            trees=[200, 400, 600],
            max_depth=[UNLIMITED_DEPTH, 20, 40],
            min_leaf=[1, 2, 5],
            features_per_split=["sqrt", "log2"],
        ),
    },
    ForestSettings(trees=200, max_depth=40, features_per_split="log2"),
)

# Fast at training and inference, so it is used for routine scoring and experiments.
LINEAR_SVM = SvmSettings(kernel="linear", c=0.1, gamma="none")

SVM = ModelFamily(
    "svm",
    SvmSettings,
    SvmModel,
    fit_svms,
    {
        "quick": [
            *build_param_grid(
                SvmSettings, kernel=["linear"], c=[1.0, 10.0], gamma=["none"]
            ),
            *build_param_grid(
                SvmSettings, kernel=["rbf"], c=[1.0, 10.0], gamma=["scale"]
            ),
        ],
        "default": [
            *build_param_grid(
                SvmSettings, kernel=["linear"], c=[0.1, 1.0, 10.0], gamma=["none"]
            ),
            *build_param_grid(
                SvmSettings,
                kernel=["rbf"],
                c=[1.0, 10.0, 100.0],
                gamma=["scale", "0.1", "0.01"],
            ),
        ],
    },
    LINEAR_SVM,
)

MLP = ModelFamily(
    "mlp",
    MlpSettings,
    MlpModel,
    fit_mlps,
    {
        "quick": [MlpSettings(components=200)],
        "default": build_param_grid(
            MlpSettings,
            components=[200, 300],
            layers=[(256, 128), (256, 128, 64)],
            alpha=[1e-4, 1e-3],
        ),
        "full": build_param_grid(
            MlpSettings,
            components=[100, 200, 300, 400, 500],
            layers=[(256, 128), (256, 128, 64), (384, 192)],
            alpha=[1e-5, 1e-4, 1e-3],
            learning_rate=[5e-4, 1e-3, 2e-3],
        ),
    },
    MlpSettings(components=200, alpha=1e-3),
)

FAMILIES = {family.name: family for family in (RANDOM_FOREST, SVM, MLP)}


def get_model_family(settings: Settings) -> ModelFamily:
    """Return the model family that ``settings`` belong to."""
    return next(
        family
        for family in FAMILIES.values()
        if isinstance(settings, family.settings_type)
    )
