"""Schemas and source-to-column mappings for the five catalog entities."""

from collections.abc import Iterable
from dataclasses import dataclass

# Nested values are stored as JSON strings so that unknown fields are preserved on load.
JSON = "string"


@dataclass(frozen=True)
class Field:
    """A table column. `sent_as` is the source field name, if it differs from the column name."""

    name: str
    type: str
    sent_as: str | None = None

    @property
    def source(self) -> str:
        """The name of the source field that populates this column."""
        return self.sent_as or self.name


def build_alias_exprs(fields: Iterable[Field]) -> list[str]:
    """Build SQL expressions that alias each source field to its column name."""
    return [f"{field.source} AS {field.name}" for field in fields]


@dataclass(frozen=True)
class Entity:
    """A table definition. The first field is the primary key; `unstored` source fields are expected but dropped."""

    name: str
    fields: tuple[Field, ...]
    unstored: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def expected_fields(self) -> list[str]:
        """The field names expected in an API record."""
        return [field.source for field in self.fields] + list(self.unstored)


@dataclass(frozen=True)
class Lookup(Entity):
    """A lookup table that games reference through the JSON array column of the same name.

    `id_path` is the path to the foreign key within each element of that array.
    """

    id_path: tuple[str, ...] = ("id",)

    @property
    def label(self) -> str:
        """The alias of the `name` column in the marts, such as `genre_name`."""
        return self.key.removesuffix("_id") + "_name"


GAMES = Entity(
    "games",
    (
        Field("game_id", "bigint", sent_as="id"),
        Field("name", "string"),
        Field("slug", "string"),
        Field("released", "date"),
        Field("tba", "boolean"),
        Field("background_image", "string"),
        Field("rating", "decimal(3,2)"),
        Field("ratings", JSON),
        Field("rating_top", "decimal(5,2)"),
        Field("ratings_count", "int"),
        Field("reviews_text_count", "int"),
        Field("metacritic", "decimal(5,2)"),
        Field("added", "int"),
        Field("added_by_status", JSON),
        Field("playtime", "decimal(5,2)"),
        Field("suggestions_count", "int"),
        Field("updated_at", "timestamp_ntz", sent_as="updated"),
        Field("reviews_count", "int"),
        Field("platforms", JSON),
        Field("genres", JSON),
        Field("stores", JSON),
        Field("tags", JSON),
        Field("esrb_rating", JSON),
    ),
    unstored=(
        "user_game",
        "community_rating",
        "saturated_color",
        "dominant_color",
        "parent_platforms",
        "clip",
        "short_screenshots",
    ),
)

_NAME_FIELD = Field("name", "string")
_LISTING_FIELDS = (
    Field("slug", "string"),
    Field("games_count", "int"),
    Field("image_background", "string"),
)
_SAMPLE_GAMES_FIELD = Field("games", JSON)

GENRES = Lookup(
    "genres",
    (
        Field("genre_id", "bigint", sent_as="id"),
        _NAME_FIELD,
        *_LISTING_FIELDS,
        _SAMPLE_GAMES_FIELD,
    ),
)
PLATFORMS = Lookup(
    "platforms",
    (
        Field("platform_id", "bigint", sent_as="id"),
        _NAME_FIELD,
        *_LISTING_FIELDS,
        _SAMPLE_GAMES_FIELD,
    ),
    unstored=("image", "year_start", "year_end"),
    id_path=("platform", "id"),
)
STORES = Lookup(
    "stores",
    (
        Field("store_id", "bigint", sent_as="id"),
        _NAME_FIELD,
        Field("domain", "string"),
        *_LISTING_FIELDS,
        _SAMPLE_GAMES_FIELD,
    ),
    id_path=("store", "id"),
)
TAGS = Lookup(
    "tags",
    (
        Field("tag_id", "bigint", sent_as="id"),
        _NAME_FIELD,
        *_LISTING_FIELDS,
        Field("language", "string"),
        _SAMPLE_GAMES_FIELD,
    ),
)

LOOKUPS = (GENRES, PLATFORMS, STORES, TAGS)
ENTITIES = (GAMES, *LOOKUPS)

# Sort keys that define the order in which fetches and change feed events are applied.
FETCH_ORDER = ("fetched_at", "fetch_id")
CHANGE_ORDER = ("synced_at", "change_id")
