"""Definitions of all tables that the jobs read or write: column types, constraints and partitioning.

Integer codes are always stored as bigint. Their narrower business ranges, like string lengths, are
validated at load time, so that an invalid value can be reported instead of being truncated.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from cardmart import columns as c
from cardmart.functions.measures import MONEY_TOTAL_TYPE


@dataclass(frozen=True)
class Field:
    """A column definition with its constraints. `bits` is the signed integer width that values must fit."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    bits: int | None = None
    allowed: tuple[str, ...] = ()


@dataclass(frozen=True)
class Table:
    """A table's columns, keys and partitioning.

    `key` is the natural key and `surrogate` the surrogate key. `parents` are the tables that it references;
    foreign key columns have the same names as the parent's primary key. `lineage` columns support resumable and
    incremental loads, and are null in externally written rows. With `newest_by`, updates are appended as new
    row versions, and readers get the latest version per key, ordered by those columns.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    surrogate: str | None = None
    parents: tuple[Table, ...] = ()
    lineage: tuple[Field, ...] = ()
    by_delivery: bool = False
    by_month_of: str | None = None
    newest_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        return self.fields + self.lineage

    @property
    def stored_columns(self) -> list[str]:
        return [field.name for field in self.stored_fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.stored_fields)

    @property
    def primary_key(self) -> tuple[str, ...]:
        return (self.surrogate,) if self.surrogate else self.key

    def field(self, name: str) -> Field:
        return {field.name: field for field in self.stored_fields}[name]


def as_optional(*fields: Field) -> tuple[Field, ...]:
    return tuple(replace(field, required=False) for field in fields)


def _text_field(name: str, max_length: int) -> Field:
    return Field(name, "string", required=True, max_length=max_length)


def _integer_field(name: str, bits: int | None = None) -> Field:
    return Field(name, "bigint", required=True, bits=bits)


def _calendar_field(name: str) -> Field:
    return Field(name, "smallint", required=True)


def _as_string_fields(fields: Iterable[Field]) -> tuple[Field, ...]:
    return tuple(Field(field.name, "string") for field in fields)


_member = _text_field(c.MEMBER_ID, 64)
_member_name = _text_field(c.MEMBER_NAME, 100)
_join_date = Field(c.JOIN_DATE, "date")
_band = _integer_field(c.INCOME_BAND, 16)
_band_text = _text_field(c.INCOME_BAND_DESCRIPTION, 50)
_cooperative = _text_field(c.COOPERATIVE, 4)
_branch_number = _integer_field(c.BRANCH_NUMBER, 16)
_account = _integer_field(c.ACCOUNT, 32)
_card = _integer_field(c.CARD)
_amount = Field(c.AMOUNT, "decimal(15,2)")
_mode = Field(
    c.PAYMENT_MODE, "string", required=True, max_length=10, allowed=c.PAYMENT_MODES
)
_city = _text_field(c.CITY, 100)
_last_timestamp = Field(c.LAST_TRANSACTION_TIME, "timestamp_ntz")
_load_time = Field(c.LOAD_TIME, "timestamp_ntz")
_line = Field(c.LINE_ID, "bigint")
_delivery = Field(c.BATCH_DATE, "date")
_delivery_span = (Field(c.FIRST_BATCH_DATE, "date"), Field(c.LAST_BATCH_DATE, "date"))
_submission = Field(c.SUBMISSION, "timestamp_ntz")
_digest = Field("digest", "string")
_reasons = Field(c.REASONS, "string")

# Schemas of the three feeds after cleaning.
MEMBER_FIELDS = (_member, _member_name, _join_date, *as_optional(_band, _band_text))
BRANCH_FIELDS = (
    _cooperative,
    _text_field(c.COOPERATIVE_NAME, 100),
    _branch_number,
    _text_field(c.BRANCH_NAME, 100),
)
TRANSACTION_FIELDS = (
    _member,
    _cooperative,
    _branch_number,
    _account,
    _card,
    Field(c.TRANSACTION_TIME, "timestamp_ntz", required=True),
    _amount,
    *as_optional(_mode, _city),
)

# Raw tables: the three feeds as delivered.
RAW_MEMBERS = Table(
    "raw_associados", _as_string_fields(MEMBER_FIELDS), lineage=(_line, _delivery)
)
RAW_BRANCHES = Table(
    "raw_agencias", _as_string_fields(BRANCH_FIELDS), lineage=(_line, _delivery)
)
RAW_TRANSACTIONS = Table(
    "raw_transacoes", _as_string_fields(TRANSACTION_FIELDS), lineage=(_delivery,)
)

MEMBER_FEED = "associados"
BRANCH_FEED = "agencias"
TRANSACTION_FEED = "transacoes"
FEEDS = {
    MEMBER_FEED: RAW_MEMBERS,
    BRANCH_FEED: RAW_BRANCHES,
    TRANSACTION_FEED: RAW_TRANSACTIONS,
}

# Staging tables.
BANDS = Table(
    "dim_faixa_renda", (_band, _band_text), key=(c.INCOME_BAND,), lineage=_delivery_span
)
BRANCHES = Table(
    "stg_agencias", BRANCH_FIELDS, key=c.BRANCH_KEY, lineage=_delivery_span
)
MEMBERS = Table(
    "stg_associados",
    (_member, _member_name, _join_date, *as_optional(_band)),
    key=(c.MEMBER_ID,),
    parents=(BANDS,),
    lineage=_delivery_span,
)
TRANSACTIONS = Table(
    "stg_transacoes",
    (_integer_field(c.TRANSACTION_ID), *TRANSACTION_FIELDS),
    surrogate=c.TRANSACTION_ID,
    parents=(MEMBERS, BRANCHES),
    lineage=(_delivery, _submission),
    by_delivery=True,
    by_month_of=c.TRANSACTION_TIME,
)
STAGING_TABLES = (BANDS, BRANCHES, MEMBERS, TRANSACTIONS)

# The flat (denormalized) member table.
INDICATOR_FIELDS = (
    Field("flg_associado_frequente", "boolean"),
    Field("flg_ativo_credito", "boolean"),
    Field("flg_ativo_debito", "boolean"),
    Field("qtd_transacoes_3m", "bigint"),
    Field("vlr_total_3m", MONEY_TOTAL_TYPE),
    Field("vlr_credito_3m", MONEY_TOTAL_TYPE),
    Field("vlr_debito_3m", MONEY_TOTAL_TYPE),
    _last_timestamp,
)
FLAT = Table(
    "flat_associados",
    (
        *MEMBER_FIELDS,
        Field("cod_cooperativa_principal", "string", max_length=4),
        Field("cod_agencia_principal", "bigint", bits=16),
        Field("des_agencia_principal", "string", max_length=100),
        *INDICATOR_FIELDS,
        Field("dat_geracao_flat", "timestamp_ntz"),
    ),
    key=(c.MEMBER_ID,),
)

# The star schema.
DIM_CALENDAR = Table(
    "dim_tempo",
    (
        _integer_field("sk_tempo"),
        Field(c.DAY, "date", required=True),
        _calendar_field("num_ano"),
        _calendar_field("num_semestre"),
        _calendar_field("num_trimestre"),
        _calendar_field("num_mes"),
        _text_field("des_mes", 20),
        _calendar_field("num_semana_ano"),
        _calendar_field("num_dia_mes"),
        _calendar_field("num_dia_semana"),
        _text_field("des_dia_semana", 15),
        Field("flg_fim_semana", "boolean", required=True),
    ),
    key=(c.DAY,),
    surrogate="sk_tempo",
)
DIM_MEMBER = Table(
    "dim_associado",
    (_integer_field("sk_associado"), *MEMBER_FIELDS, _load_time),
    key=(c.MEMBER_ID,),
    surrogate="sk_associado",
)
DIM_BRANCH = Table(
    "dim_agencia",
    (_integer_field("sk_agencia"), *BRANCH_FIELDS, _load_time),
    key=c.BRANCH_KEY,
    surrogate="sk_agencia",
)
DIM_CARD = Table(
    "dim_cartao",
    (_integer_field("sk_cartao"), _card, _account, _load_time),
    key=(c.CARD,),
    surrogate="sk_cartao",
    lineage=(_last_timestamp,),
    newest_by=(c.LAST_TRANSACTION_TIME, c.ACCOUNT),
)
DIM_MODE = Table(
    "dim_modalidade",
    (_integer_field("sk_modalidade"), _mode),
    key=(c.PAYMENT_MODE,),
    surrogate="sk_modalidade",
)
DIM_CITY = Table(
    "dim_localidade",
    (_integer_field("sk_localidade"), _city),
    key=(c.CITY,),
    surrogate="sk_localidade",
)
DIMENSIONS = (DIM_CALENDAR, DIM_MEMBER, DIM_BRANCH, DIM_CARD, DIM_MODE, DIM_CITY)
FACTS = Table(
    "fct_transacoes",
    (
        _integer_field("sk_transacao"),
        _integer_field("sk_tempo"),
        _integer_field("sk_associado"),
        _integer_field("sk_agencia"),
        _integer_field("sk_cartao"),
        _integer_field("sk_modalidade"),
        Field("sk_localidade", "bigint"),
        Field("dat_hora_transacao", "timestamp_ntz", required=True),
        _amount,
        _load_time,
    ),
    surrogate="sk_transacao",
    parents=DIMENSIONS,
    lineage=(Field(c.TRANSACTION_ID, "bigint"),),
    by_month_of="dat_hora_transacao",
)

# In dependency order: parent tables come before their children.
WAREHOUSE_TABLES = (*STAGING_TABLES, FLAT, *DIMENSIONS, FACTS)


def _build_quarantine_table(name: str, *fields: Field) -> Table:
    return Table(name, (_delivery, *fields, _reasons), by_delivery=True)


# Quarantine tables for records rejected during a load.
QUARANTINE_ID = "id_rejeicao"
REJECTED_LINES = Table(
    "rej_linhas",
    (
        _delivery,
        Field("feed", "string"),
        Field(c.FILE_NAME, "string"),
        Field("line", "string"),
    ),
    by_delivery=True,
)
REJECTED_BANDS = _build_quarantine_table(
    "rej_faixas_renda", *as_optional(_band, _band_text)
)
REJECTED_BRANCHES = _build_quarantine_table(
    "rej_agencias", *as_optional(*BRANCH_FIELDS), _line
)
REJECTED_MEMBERS = _build_quarantine_table(
    "rej_associados", *as_optional(*MEMBER_FIELDS), _line
)
REJECTED_TRANSACTIONS = replace(
    _build_quarantine_table("rej_transacoes", *RAW_TRANSACTIONS.fields),
    lineage=(Field(QUARANTINE_ID, "bigint"),),
)
RELEASED_TRANSACTIONS = Table(
    "lib_transacoes",
    (_delivery, Field("released_on", "date"), *TRANSACTION_FIELDS),
    lineage=(Field(QUARANTINE_ID, "bigint"), Field("release_no", "bigint")),
)

# History of all accepted bands, branches and members. External rows that they overwrote have a null batch date.
ARCHIVES = {
    table: Table(
        name, (_delivery, *table.fields), lineage=(Field(c.SUBMISSION_NO, "bigint"),)
    )
    for table, name in (
        (BANDS, "arq_faixas_renda"),
        (BRANCHES, "arq_agencias"),
        (MEMBERS, "arq_associados"),
    )
}

# Load audit: one row per feed of each fully loaded dated batch. Batches loaded from files also store the file digest.
AUDIT_COUNTS = (
    "rows_read",
    "duplicates_removed",
    "rows_dropped",
    "rows_rejected",
    "rows_loaded",
    "invalid_modes",
)
LEDGER = Table(
    "ctl_cargas",
    (
        _delivery,
        Field("feed", "string"),
        *(Field(name, "bigint") for name in AUDIT_COUNTS),
    ),
    key=(c.BATCH_DATE, "feed"),
    lineage=(Field("checksum", "decimal(38,0)"), _digest),
)

# Submission log: one row when a set of files starts loading, and another once it is loaded or skipped.
SUBMISSIONS = Table(
    "ctl_remessas",
    (
        _integer_field(c.SUBMISSION_NO),
        _submission,
        _digest,
        _text_field("status", 7),
        *map(_integer_field, ("rows_read", "rows_loaded")),
    ),
)

# One row per star schema load attempt, with its high-water marks for the staging ID and dimension keys.
STAR_RUNS = Table(
    "ctl_estrela",
    tuple(
        map(
            _integer_field,
            ("run_no", c.TRANSACTION_ID, "sk_tempo", "sk_agencia", "sk_associado"),
        )
    ),
)

# Staged transactions that a star schema load skipped because their member or branch was not found.
PENDING_TRANSACTIONS = Table("pen_transacoes", TRANSACTIONS.fields)

LOAD_TRACKING_TABLES = (
    REJECTED_LINES,
    REJECTED_BANDS,
    REJECTED_BRANCHES,
    REJECTED_MEMBERS,
    REJECTED_TRANSACTIONS,
    RELEASED_TRANSACTIONS,
    *ARCHIVES.values(),
    LEDGER,
    SUBMISSIONS,
    STAR_RUNS,
    PENDING_TRANSACTIONS,
)
