"""Queries that load and audit the register's lookup tables and replace IDs with labels."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rowloom.functions.sql import literal
from rowloom.operators.lookups import (
    Lookup,
    apply_lookups,
    audit_dictionary,
    build_dictionary,
    load_dictionary,
    find_lookup_misses,
    replace_ids,
)
from rowloom.operators.records import parse_records
from rowloom.register import (
    CITY_NAME_LOOKUP,
    KEY,
    OCCUPATION_TITLE_LOOKUP,
    PERSON_NAME_LOOKUP,
    Register,
    get_export_fields,
)

_PERSON_ID_FIELDS = get_export_fields("pessoa", "city", "birth_city", "occupation")


def load_lookup_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the city name lookup table. IDs with conflicting names are logged and excluded."""
    return load_dictionary(Register(spark, data_dir).lines("city"), CITY_NAME_LOOKUP)


def dictionary_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lookup IDs that need fixing because of duplicates or conflicting or missing labels."""
    register = Register(spark, data_dir)
    report_dfs = (
        audit_dictionary(register.lines(lookup.table), lookup)
        .filter("record_count > 1 OR fault IS NOT NULL")
        .selectExpr(
            f"{literal(lookup.table)} AS source_table",
            "id",
            "coalesce(fault, 'repeated') AS fault",
            "record_count",
        )
        for lookup in (CITY_NAME_LOOKUP, OCCUPATION_TITLE_LOOKUP, PERSON_NAME_LOOKUP)
    )
    return reduce(DataFrame.union, report_dfs)


def lookup_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each account's lender ID with the lender name."""
    register = Register(spark, data_dir)
    accounts_df = register.table("accounts").selectExpr(
        "account_id", "lender_id", "principal_cents"
    )
    return replace_ids(accounts_df, {"lender_id": register.lender_names()})


def lookup_multi_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each account's lender and servicer IDs with names from the same lookup table."""
    register = Register(spark, data_dir)
    id_cols = ("lender_id", "servicer_id")
    accounts_df = register.table("accounts").selectExpr(
        "account_id", "person_id", *id_cols, "product"
    )
    return replace_ids(accounts_df, dict.fromkeys(id_cols, register.lender_names()))


def lookup_multi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three lookups to persons, with the last taking precedence for ``birth_city``."""
    register = Register(spark, data_dir)
    lookups = [
        CITY_NAME_LOOKUP,
        OCCUPATION_TITLE_LOOKUP,
        Lookup("city", KEY, "code", ("birth_city",)),
    ]
    persons_df = apply_lookups(
        parse_records(register.lines("pessoa"), _PERSON_ID_FIELDS, "pessoa"),
        lookups,
        lambda lookup: build_dictionary(register.lines(lookup.table), lookup),
        namespace="pessoa",
        key=KEY,
    )
    return persons_df.selectExpr(
        "line_id", *(f"pessoa_{field}" for field in _PERSON_ID_FIELDS)
    )


def lookup_large_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve account holder and guarantor names using a lookup as large as the persons table."""
    register = Register(spark, data_dir)
    name_lookup = build_dictionary(register.lines("pessoa"), PERSON_NAME_LOOKUP)
    accounts_df = register.table("accounts").selectExpr(
        "account_id", "person_id AS holder", "guarantor_id AS guarantor"
    )
    return replace_ids(accounts_df, {"holder": name_lookup, "guarantor": name_lookup})


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report city and occupation IDs in person records that have no label, with the reason."""
    register = Register(spark, data_dir)
    persons_df = parse_records(register.lines("pessoa"), _PERSON_ID_FIELDS)
    return find_lookup_misses(
        persons_df, [CITY_NAME_LOOKUP, OCCUPATION_TITLE_LOOKUP], register.lines
    )
