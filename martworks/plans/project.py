"""Project definition: each model with its layer, inputs and data quality checks."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from martworks.models import cohorts, marts, staging, synthetic
from martworks.models.orders import last_delivered_orders
from martworks.operators.checks import (
    Check,
    accepted_values,
    not_null,
    satisfies,
    unique,
)
from martworks.plans.settings import Settings
from martworks.sources.raw import ORDER_STATUSES


@dataclass(frozen=True)
class Model:
    """A table defined by a single transformation of other tables."""

    name: str
    layer: str
    # The sources or models passed to ``select``, in parameter order.
    inputs: Sequence[str]
    select: Callable[..., DataFrame]
    checks: Sequence[Check] = ()
    # Columns added on write, all set to the load timestamp.
    audit_columns: Sequence[str] = ("etl_at",)
    # A merge key makes the model incremental: once its table exists, rows are upserted into it.
    merge_key: tuple[str, ...] = ()
    # Model-level overrides of the run variables and project settings.
    settings: Settings = field(default_factory=dict)

    @property
    def table_name(self) -> str:
        return f"{self.layer}.{self.name}"


class Project:
    """Models keyed by name in topological order, plus project-level settings."""

    def __init__(self, models: Iterable[Model], settings: Settings | None = None):
        self.settings = settings or {}
        self.models: dict[str, Model] = {}
        for model in models:
            dependents = [
                other.name
                for other in self.models.values()
                if model.name in other.inputs
            ]
            if dependents or model.name in (*self.models, *model.inputs):
                raise ValueError(
                    f"{model.name} must be listed once, before whatever reads it"
                )
            self.models[model.name] = model

    def model(self, name: str) -> Model:
        if name not in self.models:
            raise ValueError(
                f"unknown model {name!r}; choose from {', '.join(self.models)}"
            )
        return self.models[name]

    def needs(self, name: str) -> list[str]:
        """Return the models that ``name`` depends on directly."""
        return [
            input_name
            for input_name in self.model(name).inputs
            if input_name in self.models
        ]

    def with_upstream(self, *names: str) -> list[str]:
        """Return ``names`` and all their transitive upstream models, in project order."""
        selected = {self.model(name).name for name in names}
        for name in reversed(self.models):
            if name in selected:
                selected.update(self.needs(name))
        return [name for name in self.models if name in selected]

    def preview(self, name: str, read_source: Callable[[str], DataFrame]) -> DataFrame:
        """Build a model's DataFrame directly from the sources, without writing any tables."""
        if name not in self.models:
            return read_source(name)
        model = self.models[name]
        return model.select(
            *(self.preview(input_name, read_source) for input_name in model.inputs)
        )

    def with_model(self, model: Model) -> Project:
        """Return a copy with ``model`` replacing the model of the same name, or appended if new."""
        return Project({**self.models, model.name: model}.values(), self.settings)

    def configured(
        self, settings: Settings, model_settings: Mapping[str, Settings]
    ) -> Project:
        """Return a copy with the given project-level and per-model setting overrides."""
        project = Project(self.models.values(), {**self.settings, **settings})
        for name, overrides in model_settings.items():
            model = self.model(name)
            configured_model = dataclasses.replace(
                model, settings={**model.settings, **overrides}
            )
            project = project.with_model(configured_model)
        return project


ORDER_CHECKS = (not_null("order_id"), unique("order_id"), not_null("customer_id"))

STG_RAW_ORDERS = Model(
    name="stg_raw_orders",
    layer="staging",
    inputs=("raw_orders",),
    select=staging.stg_raw_orders,
    checks=ORDER_CHECKS,
)
STG_RAW_CUSTOMERS = Model(
    name="stg_raw_customers",
    layer="staging",
    inputs=("raw_customers",),
    select=staging.stg_raw_customers,
    checks=(not_null("customer_id"), unique("customer_id"), not_null("customer_name")),
)
STG_SALES = Model(
    name="stg_sales",
    layer="staging",
    inputs=("raw_sales",),
    select=staging.stg_sales,
    checks=(
        not_null("sale_id"),
        not_null("product_id"),
        not_null("customer_id"),
        unique("sale_id"),
    ),
    audit_columns=(),
)
CUSTOMER_ORDERS = Model(
    name="customer_orders",
    layer="marts",
    inputs=("stg_raw_orders", "stg_raw_customers"),
    select=marts.customer_orders,
    checks=ORDER_CHECKS,
)
ORDERS = Model(
    name="orders",
    layer="marts",
    inputs=("stg_raw_orders",),
    select=marts.orders,
    checks=(not_null("customer_id"), unique("customer_id")),
    audit_columns=("processed_at", "etl_at"),
)

PROJECT = Project(
    [STG_RAW_ORDERS, STG_RAW_CUSTOMERS, STG_SALES, CUSTOMER_ORDERS, ORDERS]
)

CUSTOMER_MONTHS = Model(
    name="customer_months",
    layer="intermediate",
    inputs=("stg_raw_orders",),
    select=cohorts.customer_months,
    checks=(not_null("customer_id"), not_null("activity_month")),
)
CUSTOMER_COHORTS = Model(
    name="customer_cohorts",
    layer="marts",
    inputs=("customer_months",),
    select=cohorts.customer_cohorts,
    checks=(
        not_null("cohort_month"),
        satisfies("retention", "retention BETWEEN 0 AND 1"),
    ),
)
COHORT_PROJECT = Project([STG_RAW_ORDERS, CUSTOMER_MONTHS, CUSTOMER_COHORTS])

# For a source that delivers only new and changed orders, which each run upserts. The last
# delivery wins, both within a run and across runs.
INCREMENTAL_ORDERS = Model(
    name="incremental_orders",
    layer="intermediate",
    inputs=("raw_orders",),
    select=last_delivered_orders,
    checks=(
        not_null("order_id"),
        unique("order_id"),
        not_null("customer_id", "WARN"),
        accepted_values("status", ORDER_STATUSES, "WARN"),
        satisfies("amount", "amount >= 0", "WARN"),
    ),
    merge_key=("order_id",),
)


def skew_workload(
    spark: SparkSession,
    order_count: int = synthetic.DEFAULT_ORDER_COUNT,
    deterministic: bool = False,
) -> Project:
    """Return the project with its order staging model built from heavily skewed synthetic orders."""
    synthetic_model = dataclasses.replace(
        STG_RAW_ORDERS,
        inputs=(),
        select=lambda: synthetic.skewed_orders(spark, order_count, deterministic),
    )
    return PROJECT.with_model(synthetic_model)
