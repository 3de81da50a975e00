"""Schemas for the nine warehouse tables and four feeds, with the constraints enforced on load."""

from dataclasses import dataclass, replace

NOW = "localtimestamp()"
TODAY = "current_date()"


@dataclass(frozen=True)
class Field:
    """A column definition.

    `default` is the SQL expression used when the column is omitted. `parent` is the table a foreign key references.
    """

    name: str
    type: str
    required: bool = False
    default: str | None = None
    parent: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The first field is the primary key.

    `unique` defines an additional composite unique key. `lineage` lists storage-only columns that record a row's
    source, so a late-arriving update can't overwrite a newer one. A `serial` key is generated from the table's own
    sequence. A merge rewrites only the affected partitions, defined by ranges of the integer column `range_key` or
    by the SQL expression `partition_by`.
    """

    name: str
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()
    lineage: tuple[Field, ...] = ()
    serial: bool = False
    range_key: str | None = None
    partition_by: str | None = None

    @classmethod
    def derived(
        cls, name: str, partition_by: str | None = None, /, **column_types: str
    ) -> "TableSpec":
        """Build the spec for a derived table, which has no constraints to enforce."""
        return cls(
            name,
            tuple(Field(*column) for column in column_types.items()),
            partition_by=partition_by,
        )

    def in_ranges_of(self, column: str) -> "TableSpec":
        return replace(self, range_key=column)

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def parents(self) -> dict[str, str]:
        """The parent table of each foreign-key column."""
        return {field.name: field.parent for field in self.fields if field.parent}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def _key(name: str, data_type: str = "bigint") -> Field:
    return Field(name, data_type, required=True)


PLAYER_MEASURES = (
    "goals",
    "assists",
    "shots",
    "plus_minus",
    "penalty_minutes",
    "time_on_ice_seconds",
)
TEAM_MEASURES = ("goals", "shots", "hits", "power_play_goals")
RECORD_MEASURES = ("wins", "losses", "ot_losses", "points")

_GAME_ID = Field("game_id", "bigint", parent="games")
_PLAYER_ID = Field("player_id", "bigint", parent="players")
_TEAM_ID = Field("team_id", "bigint", parent="teams")
_FEED_LINEAGE_FIELDS = (
    Field("updated_at", "timestamp_ntz"),
    Field("update_id", "bigint"),
)
_PAYLOAD_LINEAGE_FIELDS = (Field("payload_id", "bigint"), Field("entry_no", "int"))
_QUARANTINE_LINEAGE_FIELDS = (Field("quarantine_id", "bigint"),)

INGESTION_RUNS = TableSpec(
    "ingestion_runs",
    (
        _key("run_id"),
        Field("dag_id", "string", required=True),
        Field("source", "string", required=True),
        Field("endpoint", "string", required=True),
        Field("started_at", "timestamp_ntz", default=NOW),
        Field("finished_at", "timestamp_ntz"),
        Field("status", "string"),
        Field("records_fetched", "int", default="0"),
        Field("error_message", "string"),
    ),
    lineage=(Field("request_id", "bigint"), Field("http_status", "int")),
    serial=True,
)

RAW_API_PAYLOADS = TableSpec(
    "raw_api_payloads",
    (
        _key("id"),
        Field("run_id", "bigint", parent="ingestion_runs"),
        Field("endpoint", "string", required=True),
        Field("fetched_at", "timestamp_ntz", default=NOW),
        Field("payload", "string", required=True),
    ),
    lineage=(Field("records", "int"),),
    serial=True,
)

TEAMS = TableSpec(
    "teams",
    (
        _key("team_id"),
        Field("name", "string", required=True),
        Field("abbreviation", "string"),
        Field("city", "string"),
        Field("conference", "string"),
        Field("division", "string"),
        Field("active", "boolean", default="true"),
    ),
    lineage=_PAYLOAD_LINEAGE_FIELDS,
)

PLAYERS = TableSpec(
    "players",
    (
        _key("player_id"),
        Field("full_name", "string", required=True),
        Field("position", "string"),
        _TEAM_ID,
        Field("birth_date", "date"),
        Field("nationality", "string"),
        Field("active", "boolean", default="true"),
    ),
    lineage=_FEED_LINEAGE_FIELDS,
)

GAMES = TableSpec(
    "games",
    (
        _key("game_id"),
        Field("season", "int"),
        Field("game_date", "date"),
        Field("home_team_id", "bigint", parent="teams"),
        Field("away_team_id", "bigint", parent="teams"),
        Field("home_score", "int"),
        Field("away_score", "int"),
        Field("status", "string"),
        Field("venue", "string"),
    ),
    lineage=_FEED_LINEAGE_FIELDS + _PAYLOAD_LINEAGE_FIELDS,
    range_key="game_id",
)

PLAYER_GAME_STATS = TableSpec(
    "player_game_stats",
    (
        _key("id"),
        _GAME_ID,
        _PLAYER_ID,
        _TEAM_ID,
        *(Field(name, "int", default="0") for name in PLAYER_MEASURES),
    ),
    unique=("game_id", "player_id"),
    lineage=_QUARANTINE_LINEAGE_FIELDS,
    serial=True,
    range_key="game_id",
)

TEAM_GAME_STATS = TableSpec(
    "team_game_stats",
    (
        _key("id"),
        _GAME_ID,
        _TEAM_ID,
        *(Field(name, "int", default="0") for name in TEAM_MEASURES),
        Field("penalty_kill_success", "boolean"),
    ),
    unique=("game_id", "team_id"),
    lineage=_QUARANTINE_LINEAGE_FIELDS,
    serial=True,
    range_key="game_id",
)

SEASONS = TableSpec(
    "seasons",
    (_key("season", "int"), Field("start_year", "int"), Field("end_year", "int")),
)

STANDINGS_SNAPSHOT = TableSpec(
    "standings_snapshot",
    (
        _key("id"),
        Field("season", "int"),
        _TEAM_ID,
        Field("snapshot_date", "date", default=TODAY),
        *(Field(name, "int", default="0") for name in RECORD_MEASURES),
    ),
    lineage=_PAYLOAD_LINEAGE_FIELDS,
    serial=True,
)

API_RESPONSES = TableSpec(
    "api_responses",
    (
        _key("request_id"),
        Field("requested_at", "timestamp_ntz", required=True),
        Field("endpoint", "string", required=True),
        Field("http_status", "int"),
        Field("body", "string"),
    ),
)

PLAYER_UPDATES = TableSpec(
    "player_updates",
    (
        _key("update_id"),
        Field("updated_at", "timestamp_ntz", required=True),
        Field("player_id", "bigint"),
        Field("full_name", "string"),
        Field("position", "string"),
        _TEAM_ID,
        Field("birth_date", "string"),
        Field("nationality", "string"),
        Field("active", "string"),
    ),
)

GAME_UPDATES = TableSpec(
    "game_updates",
    (
        _key("update_id"),
        Field("updated_at", "timestamp_ntz", required=True),
        Field("game_id", "bigint"),
        *GAMES.fields[1:],
    ),
)

BOXSCORE_LINES = TableSpec(
    "boxscore_lines",
    (
        _key("line_id"),
        Field("recorded_at", "timestamp_ntz", required=True),
        _GAME_ID,
        _PLAYER_ID,
        _TEAM_ID,
        Field("period_no", "int"),
        *(Field(name, "int") for name in PLAYER_MEASURES),
        Field("hits", "int"),
        Field("power_play_goals", "int"),
        Field("penalty_killed", "boolean"),
    ),
)


def _build_quarantine_spec(fact_spec: TableSpec, name: str) -> TableSpec:
    """Build the quarantine table spec for rejected fact rows.

    Integer measures are unvalidated, so they are widened to bigint. `outcome` records why the last retry failed.
    """
    columns = (
        Field(field.name, "bigint" if field.type == "int" else field.type)
        for field in fact_spec.fields[1:]
    )
    fields = (_key("quarantine_id"), Field("quarantined_at", "timestamp_ntz"), *columns)
    return TableSpec(name, fields, lineage=(Field("outcome", "string"),))


QUARANTINED_PLAYER_FACTS = _build_quarantine_spec(
    PLAYER_GAME_STATS, "quarantined_player_facts"
)
QUARANTINED_TEAM_FACTS = _build_quarantine_spec(
    TEAM_GAME_STATS, "quarantined_team_facts"
)
FACT_QUARANTINES = {
    spec.name: spec for spec in (QUARANTINED_PLAYER_FACTS, QUARANTINED_TEAM_FACTS)
}

# In dependency order: parent tables precede the tables that reference them.
TABLES = {
    spec.name: spec
    for spec in (
        INGESTION_RUNS,
        RAW_API_PAYLOADS,
        TEAMS,
        PLAYERS,
        GAMES,
        PLAYER_GAME_STATS,
        TEAM_GAME_STATS,
        SEASONS,
        STANDINGS_SNAPSHOT,
    )
}

# Feeds have at-least-once delivery: rows with the same key are exact duplicates.
FEEDS = {
    spec.name: spec
    for spec in (API_RESPONSES, PLAYER_UPDATES, GAME_UPDATES, BOXSCORE_LINES)
}
