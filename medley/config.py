"""Configuration classes and validation rules for models, products and experiments.

The configuration is a small set of manually edited rows. It is loaded into plain Python objects so
that jobs can build literal filters and expressions from it before scanning a large table.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import NamedTuple

ENTITY_CLASSES = ("song", "album", "singer")
DEFAULT_WEIGHT = 1.0

# Supported values for a product's rerank mode.
STATIC_ORDER = 1
PERSONALIZED_ORDER = 2

_RATE_PATTERN = re.compile(r"[0-9]{1,9}")


class ConfigurationError(ValueError):
    """Raised when invalid configuration prevents a job from running."""


@dataclass(frozen=True)
class Model:
    """An upstream model that scores candidates for the items of one entity class."""

    model_id: int
    key_template: str
    name: str | None = None
    source: str | None = None
    store_type: str | None = "zset"

    def serves(self, entity_class: str) -> bool:
        """Return whether the model is keyed by ids of the given entity class."""
        return self.key_template.endswith(f"{entity_class}id")

    def key_prefix(self, entity_class: str) -> str:
        """Return the prefix that precedes the item id in the model's store keys."""
        return self.key_template.removesuffix(f"{entity_class}id")

    @property
    def entity_class(self) -> str | None:
        """The entity class the model is keyed by (song, album or singer), or None if unknown."""
        return next(filter(self.serves, ENTITY_CLASSES), None)


@dataclass(frozen=True)
class Product:
    """A set of served recommendation lists, one per catalog item of an entity class."""

    name: str
    entity_class: str
    key_template: str
    source: str | None = None
    rerank_mode: int | None = None
    run_order: int = 0

    @property
    def key_prefix(self) -> str:
        """The prefix that precedes the item id in the product's store keys."""
        return self.key_template[: self.key_template.rfind("_") + 1]


@dataclass(frozen=True)
class BlendEntry:
    """A weighted model in a blend. ``model`` is None if the id is not registered."""

    model_id: int
    weight: float
    model: Model | None


@dataclass(frozen=True)
class Blend:
    """A product and the weighted models used to build its lists."""

    product: Product
    entries: tuple[BlendEntry, ...]

    @classmethod
    def of(cls, product: Product, *model_weights: tuple[Model, float]) -> "Blend":
        """Create a blend from (model, weight) pairs."""
        return cls(
            product,
            tuple(
                BlendEntry(m.model_id, float(weight), m) for m, weight in model_weights
            ),
        )

    @property
    def faults(self) -> list[str]:
        """Validation errors that prevent the product from being blended."""
        checks = {
            "unknown_model": any(entry.model is None for entry in self.entries),
            "bad_weight": not all(
                0 <= entry.weight < math.inf for entry in self.entries
            ),
        }
        return [code for code, failed in checks.items() if failed]

    @property
    def contributing(self) -> list[BlendEntry]:
        """Positive-weight entries of the product's entity class; empty if the blend is invalid."""
        if self.faults:
            return []
        entity_class = self.product.entity_class
        return [
            e for e in self.entries if e.weight > 0 and e.model.serves(entity_class)
        ]

    @property
    def model_ids(self) -> list[int]:
        """Sorted distinct ids of the contributing models."""
        return sorted({entry.model_id for entry in self.contributing})

    @property
    def total_weight(self) -> float:
        """The blend's denominator. Includes entries of other entity classes, which add no score."""
        return sum(entry.weight for entry in self.entries)

    def reweighted(self, model_id: int, factor: float) -> "Blend":
        """Return a copy with one model's weights scaled by ``factor``; 0 disables the model."""
        entries = tuple(
            (
                replace(entry, weight=entry.weight * factor)
                if entry.model_id == model_id
                else entry
            )
            for entry in self.entries
        )
        return Blend(self.product, entries)


@dataclass(frozen=True)
class Arm:
    """An experiment arm and its traffic share. ``product`` is None if its name is not configured.

    After traffic is reallocated, ``applied_rate`` overrides the configured rate and ``buckets``
    holds the hash buckets assigned to the arm.
    """

    arm_no: int
    rate_text: str | None
    product: Product | None
    applied_rate: int | None = None
    buckets: tuple[int, ...] | None = None

    @property
    def rate(self) -> int | None:
        """The relative traffic share, or None if it does not parse as a non-negative integer."""
        if self.applied_rate is not None:
            return self.applied_rate
        return (
            int(self.rate_text)
            if _RATE_PATTERN.fullmatch(self.rate_text or "")
            else None
        )

    @property
    def source(self) -> str | None:
        """The source identifier logged with the arm's responses."""
        return self.product.source if self.product else None


@dataclass(frozen=True)
class Experiment:
    """A traffic split between products. Arms are ordered, and the first is the control."""

    name: str
    arms: tuple[Arm, ...]

    @property
    def total_rate(self) -> int:
        return sum(arm.rate or 0 for arm in self.arms)

    @property
    def faults(self) -> list[str]:
        """Validation errors that prevent users from being assigned to arms."""
        checks = {
            "unknown_product": any(arm.product is None for arm in self.arms),
            "bad_rate": any(arm.rate is None for arm in self.arms),
            "no_traffic": self.total_rate == 0,
        }
        return [code for code, failed in checks.items() if failed]

    def with_rates(self, rates: Sequence[int]) -> "Experiment":
        """Return a copy with the given rates applied and bucket assignments reset."""
        arm_rates = zip(self.arms, rates, strict=True)
        arms = (
            replace(arm, applied_rate=rate, buckets=None) for arm, rate in arm_rates
        )
        return Experiment(self.name, tuple(arms))


class ValidationIssue(NamedTuple):
    """A configuration issue found in a product or an experiment."""

    kind: str
    subject: str
    problem: str


VALIDATION_ISSUE_SCHEMA = "kind string, subject string, problem string"


def validate_products(
    blends: Sequence[Blend], models: Iterable[Model]
) -> list[ValidationIssue]:
    """Return all product validation issues, both blocking errors and warnings."""
    source_counts = Counter(blend.product.source for blend in blends)
    source_counts.update(model.source for model in models)
    issues = []
    for blend in blends:
        product = blend.product
        known_models = [entry.model for entry in blend.entries if entry.model]
        checks = {
            "unknown_class": product.entity_class not in ENTITY_CLASSES,
            "no_weight": not any(
                0 < entry.weight < math.inf for entry in blend.entries
            ),
            "class_mismatch": not all(
                model.serves(product.entity_class) for model in known_models
            ),
            "source_clash": product.source is not None
            and source_counts[product.source] > 1,
            "unknown_rerank": product.rerank_mode
            not in (None, STATIC_ORDER, PERSONALIZED_ORDER),
        }
        issue_codes = blend.faults + [code for code, failed in checks.items() if failed]
        issues += [
            ValidationIssue("product", product.name, code) for code in issue_codes
        ]
    return issues


def validate_experiments(experiments: Iterable[Experiment]) -> list[ValidationIssue]:
    """Return the validation issues for all experiments."""
    return [
        ValidationIssue("experiment", e.name, code)
        for e in experiments
        for code in e.faults
    ]


def get_valid_products(blends: Iterable[Blend]) -> list[Product]:
    """Return the products a run may write. Invalid products keep their existing data."""
    return [blend.product for blend in blends if not blend.faults]


def get_active_experiments(experiments: Iterable[Experiment]) -> list[Experiment]:
    """Return the experiments that pass validation and can receive traffic."""
    return [experiment for experiment in experiments if not experiment.faults]


def get_blend_by_name(blends: Iterable[Blend], name: str) -> Blend:
    """Return the named product's blend, raising ConfigurationError if the name is unknown."""
    by_name = {blend.product.name: blend for blend in blends}
    if name not in by_name:
        raise ConfigurationError(
            f"unknown product {name!r}; configured: {sorted(by_name)}"
        )
    return by_name[name]


def get_model_ids_by_name(models: Iterable[Model], name: str) -> list[int]:
    """Return the ids of all registered versions of a model."""
    return [model.model_id for model in models if model.name == name]


def validate_expiry(expires_at: datetime) -> None:
    """Reject a past expiry from a stale run time, since the live store would evict every list."""
    if expires_at <= datetime.now(UTC):
        raise ConfigurationError(
            f"lists would expire at {expires_at}, which has already passed"
        )
