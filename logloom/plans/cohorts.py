"""Parse the cohort definitions logged by count queries.

A definition has three levels of nested arrays: panels contain sub-panels, which contain items.
An item either *embeds* a saved query or *uses* a concept.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.json import (
    Each,
    Field,
    Flag,
    HasText,
    IsObject,
    StartsWith,
    Uuid,
)
from logloom.messages import Kind, Service
from logloom.plans.entries import entries
from logloom.session import get_service

# SQL expressions that flatten the ``panels`` column into all sub-panels and all items.
_SUB_PANELS = "flatten(panels.sub_panels)"
_ITEMS = f"flatten({_SUB_PANELS}.items)"


def definition(
    service: Service,
    panel: Mapping[str, Field] | None = None,
    sub_panel: Mapping[str, Field] | None = None,
    item: Mapping[str, Field] | None = None,
) -> Each:
    """Build the field that parses a definition's panels, with optional extra fields per level.

    Each panel has ``sub_panels``, each sub-panel has ``items``, and each item has a
    ``resource_id`` and an ``embedded`` flag.
    """
    items = Each(
        "PanelItems",
        resource_id=Uuid("Resource.Id"),
        embedded=StartsWith("Resource.UniversalId", service.query_urn),
        **(item or {}),
    )
    sub_panels = Each("SubPanels", items=items, **(sub_panel or {}))
    return Each("DTO.Panels", sub_panels=sub_panels, **(panel or {}))


def _extract_resource_ids(condition: str) -> Column:
    matching_items = (
        f"filter({_ITEMS}, item -> item.resource_id IS NOT NULL AND {condition})"
    )
    return F.expr(f"sort_array(array_distinct({matching_items}.resource_id))")


def extract_concept_ids() -> Column:
    """Return the sorted, distinct ids of the concepts used in the ``panels`` column."""
    return _extract_resource_ids("NOT item.embedded")


def extract_embedded_query_ids() -> Column:
    """Return the sorted, distinct ids of the saved queries embedded in the ``panels`` column."""
    return _extract_resource_ids("item.embedded")


def get_concept_usage(log: DataFrame) -> DataFrame:
    """Return one row per count_start entry and concept_id that it uses."""
    count_starts = entries(
        log, Kind.COUNT_START, panels=definition(get_service(log.sparkSession))
    )
    return count_starts.withColumn("concept_id", F.explode(extract_concept_ids())).drop(
        "panels"
    )


def definition_metrics_field(service: Service) -> Each:
    """Build a ``definition`` with the extra fields that ``definition_metrics`` requires."""
    return definition(
        service,
        panel={"included": Flag("IncludePanel"), "dated": IsObject("DateFilter")},
        sub_panel={"sequenced": HasText("JoinSequence.SequenceType")},
        item={"filtered": HasText("NumericFilter.Filter[0]")},
    )


def definition_metrics() -> dict[str, Column]:
    """Return size and feature counts for ``panels``, as parsed by ``definition_metrics_field``."""

    def count_matching(array_expr: str, condition: str) -> Column:
        return F.expr(f"size(filter({array_expr}, it -> {condition}))")

    return {
        "panel_count": F.size("panels"),
        "sub_panel_count": F.expr(f"size({_SUB_PANELS})"),
        "item_count": F.expr(f"size({_ITEMS})"),
        "concept_count": F.size(extract_concept_ids()),
        "embedded_items": count_matching(_ITEMS, "it.embedded"),
        "excluded_panels": count_matching("panels", "NOT it.included"),
        "dated_panels": count_matching("panels", "it.dated"),
        "sequence_joins": count_matching(_SUB_PANELS, "it.sequenced"),
        "numeric_filters": count_matching(_ITEMS, "it.filtered"),
    }
