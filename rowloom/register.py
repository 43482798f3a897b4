"""Schemas and readers for the credit register's exports, lookup tables and loaded tables."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rowloom.functions.sql import literal, prefix_name, quoted
from rowloom.operators.lookups import Lookup
from rowloom.operators.records import parse_records
from rowloom.session import run_concurrently
from rowloom.sources.exports import write_lines
from rowloom.sources.scratch import scratch_path
from rowloom.sources.tables import get_parse_parallelism, read_table, stream_table

KEY = "id"

EXPORT_FIELDS = {
    "pessoa": {
        "id": "bigint",
        "nome": "string",
        "doc": "string",
        "score": "bigint",
        "city": "bigint",
        "birth_city": "bigint",
        "occupation": "bigint",
        "income": "double",
        "active": "boolean",
    },
    "score1": {
        "id": "bigint",
        "doc": "string",
        "score1": "bigint",
        "model": "string",
        "scored_at": "bigint",
    },
    "pessoa_changes": {
        "id": "bigint",
        "changed_at": "bigint",
        "nome": "string",
        "doc": "string",
        "score": "bigint",
        "city": "bigint",
    },
    "city": {
        "id": "bigint",
        "name": "string",
        "code": "string",
        "state": "string",
        "population": "bigint",
    },
    "occupation": {"id": "bigint", "title": "string"},
}

CITY_NAME_LOOKUP = Lookup("city", KEY, "name", ("city", "birth_city"))
OCCUPATION_TITLE_LOOKUP = Lookup("occupation", KEY, "title", ("occupation",))
PERSON_NAME_LOOKUP = Lookup("pessoa", KEY, "nome")

_BATCH_LINES_SCHEMA = "line_id BIGINT, batch_no INT, line STRING"
_DICTIONARY_LINES_SCHEMA = "line_id BIGINT, line STRING"
TABLE_SCHEMAS = {
    "pessoa": _BATCH_LINES_SCHEMA,
    "score1": _BATCH_LINES_SCHEMA,
    "pessoa_changes": _BATCH_LINES_SCHEMA,
    "city": _DICTIONARY_LINES_SCHEMA,
    "occupation": _DICTIONARY_LINES_SCHEMA,
    "lenders": "lender_id BIGINT, name STRING, kind STRING",
    "accounts": """account_id BIGINT, person_id BIGINT, guarantor_id BIGINT, lender_id BIGINT,
        servicer_id BIGINT, previous_id BIGINT, product STRING, opened_at TIMESTAMP,
        principal_cents BIGINT, rate DOUBLE, term_months BIGINT, defaulted BOOLEAN""",
    "payments": """payment_id BIGINT, account_id BIGINT, paid_at TIMESTAMP, booked_at TIMESTAMP,
        amount_cents BIGINT, channel STRING, memo STRING""",
    "notices": "notice_id BIGINT, account_id BIGINT, sent_at TIMESTAMP, kind STRING, body STRING",
    "dossiers": """dossier_id BIGINT, person_id BIGINT,
        home STRUCT<street: STRING, since: STRING>, past_scores ARRAY<STRING>,
        inquiries ARRAY<STRUCT<asked_at: TIMESTAMP, reason: STRING, amount_cents: BIGINT>>,
        debts ARRAY<STRUCT<code: STRING, amount: STRING, settled: STRING>>""",
    "applications": """application_id BIGINT, person STRING, amount STRING, approved STRING,
        submitted STRING, purpose STRING""",
}


def get_export_fields(export: str, *field_names: str) -> dict[str, str]:
    """Return a name-to-type mapping for an export's key and the requested fields."""
    return {name: EXPORT_FIELDS[export][name] for name in (KEY, *field_names)}


def parse_keyed_records(
    lines: DataFrame, export: str, *field_names: str, namespace: str | None = None
) -> DataFrame:
    """Parse the key and requested fields from export lines, dropping records with a null key."""
    records = parse_records(lines, get_export_fields(export, *field_names), namespace)
    keyed_records = records.filter(f"{quoted(prefix_name(namespace, KEY))} IS NOT NULL")
    return keyed_records.selectExpr("* EXCEPT (line, line_status, object_count)")


@dataclass(frozen=True)
class Register:
    """A folder with one ``<table>.parquet`` per table. Exports are stored with one row per line."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return read_table(self.spark, self.folder, name, TABLE_SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        """Read a table's existing and newly arriving files as a streaming DataFrame."""
        return stream_table(self.spark, self.folder, name, TABLE_SCHEMAS[name])

    def lines(self, export: str, *, streaming: bool = False) -> DataFrame:
        """Read an export's raw lines, repartitioning if needed to parse them in parallel."""
        batch_df = self.table(export)
        lines = self.stream(export) if streaming else batch_df
        num_partitions = get_parse_parallelism(batch_df)
        return lines.repartition(num_partitions, "line_id") if num_partitions else lines

    def records(
        self, export: str, *field_names: str, namespace: str | None = None
    ) -> DataFrame:
        """Read the key and requested fields of an export, dropping records with a null key."""
        return parse_keyed_records(
            self.lines(export), export, *field_names, namespace=namespace
        )

    def lines_of(self, *exports: str) -> DataFrame:
        """Union the lines of several exports, adding a ``source_table`` column."""
        tagged_dfs = (
            self.lines(name).selectExpr(f"{literal(name)} AS source_table", "*")
            for name in exports
        )
        return reduce(DataFrame.union, tagged_dfs)

    def newest_delivery(self, *exports: str) -> int:
        """Return the maximum ``batch_no`` across the given exports, or 0 if they are empty."""
        lines = reduce(DataFrame.union, map(self.table, exports))
        return lines.selectExpr("coalesce(max(batch_no), 0)").first()[0]

    def lay_out(self, *exports: str, **batch_filters: str) -> str:
        """Write exports as ``<table>.json`` into a new scratch folder, for the file-based jobs.

        Each keyword argument maps an export to a SQL predicate that selects the batches to write.
        """
        folder = scratch_path(self.spark, "exports")
        predicates = dict.fromkeys(exports, "true") | batch_filters

        def write_filtered_export(export: str) -> None:
            write_lines(self.lines(export).filter(predicates[export]), folder, export)

        run_concurrently(self.spark, write_filtered_export, predicates)
        return folder

    def lender_names(self) -> DataFrame:
        """Return a lookup table of lender names with ``id`` and ``label`` columns."""
        return self.table("lenders").selectExpr("lender_id AS id", "name AS label")
