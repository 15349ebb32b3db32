"""Schemas for the input tables and for the outputs that jobs can restart from."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


WEB_EVENTS = _build_schema(
    event_id=_LONG,
    dg_id=_TEXT,
    session_id=_TEXT,
    event_ts=TimestampNTZType(),
    url=_TEXT,
    host=_TEXT,
    fragment=_TEXT,
    machine_fingerprint=_TEXT,
)

VISITORS = _build_schema(
    visitor_id=_LONG,
    dg_id=_TEXT,
    identity_type=_TEXT,
    professional_designation=_TEXT,
    npi_number=_LONG,
    primary_specialty=_TEXT,
    primary_specialty_group=_TEXT,
    birth_year=_INT,
    grad_year=_INT,
    gender=_TEXT,
    suspected_bot=_TEXT,
)

DEVICES = _build_schema(machine_fingerprint=_TEXT, platform=_TEXT, mobile=_TEXT)

UNKNOWN_TRAFFIC = _build_schema(
    traffic_date=_TEXT,
    site_domain=_TEXT,
    unqualified=_TEXT,
    sessions=_LONG,
    unique_urls=_LONG,
    pageviews=_LONG,
)

TARGET_LISTS = _build_schema(list_name=_TEXT, npi_number=_LONG)

URL_CATEGORIES = _build_schema(
    url_category_id=_LONG,
    dt_first_view=_TEXT,
    url=_TEXT,
    site_category=_TEXT,
    site_sub_category=_TEXT,
    disease_category=_TEXT,
    disease=_TEXT,
    sub_disease=_TEXT,
    pharma_firm=_TEXT,
)

CATALOG_DELIVERY = _build_schema(
    line_no=_LONG,
    first_view=_TEXT,
    site=_TEXT,
    category=_TEXT,
    sub_category=_TEXT,
    disease_area=_TEXT,
    disease_name=_TEXT,
    sub_disease=_TEXT,
    remark=_TEXT,
)

SPECIALTY_UNIVERSE = _build_schema(
    practitioner_type=_TEXT,
    primary_specialty_group=_TEXT,
    specialty=_TEXT,
    total_tagged=_LONG,
    total_universe=_LONG,
)

SESSION_EXTRACT = _build_schema(
    session_id=_TEXT,
    event_ts=TimestampNTZType(),
    dg_id=_TEXT,
    npi_number=_LONG,
    primary_specialty=_TEXT,
    primary_specialty_group=_TEXT,
    site_category=_TEXT,
    site_sub_category=_TEXT,
    disease_category=_TEXT,
    disease=_TEXT,
    pharma_firm=_TEXT,
    use_case=_TEXT,
    page_views=_LONG,
    persona=_TEXT,
)

HISTORY_ROSTER = StructType(
    [*VISITORS, *_build_schema(page_views=_LONG, n_slices=_LONG)]
)

_CATALOG_ENTRY = _build_schema(
    url_category_id=_LONG,
    category_url=_TEXT,
    site_category=_TEXT,
    site_sub_category=_TEXT,
    disease_category=_TEXT,
    disease=_TEXT,
    pharma_firm=_TEXT,
)
HISTORY_PAGE_VIEWS = StructType(
    [*_build_schema(slice=_TEXT), *WEB_EVENTS, *_CATALOG_ENTRY]
)

TABLES = {
    "web_events": WEB_EVENTS,
    "visitors": VISITORS,
    "devices": DEVICES,
    "unknown_traffic": UNKNOWN_TRAFFIC,
    "target_lists": TARGET_LISTS,
    "url_categories": URL_CATEGORIES,
    "catalog_delivery": CATALOG_DELIVERY,
    "specialty_universe": SPECIALTY_UNIVERSE,
}
