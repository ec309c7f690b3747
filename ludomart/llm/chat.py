"""Chat template rendering with a verified round trip from training text back to the original turns.

Each turn is rendered, parsed and compared with its source. On a mismatch, progressively stronger
escaping is applied until the two match; all other texts are left unchanged.
Escaping inserts `ESCAPE_MARKER`, which parsing removes: `<&;/s>` parses back to `</s>`, but a tokenizer
will not treat it as the control string. Only built-in Spark functions are used.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.functions.expressions import nested_lit, let
from ludomart.llm.support.batches import text_or_empty
from ludomart.llm.support.running import exclusive_scan
from ludomart.llm.support.stretches import SubstringFn, with_substring_fn
from ludomart.operators.sequences import Sequences
from ludomart.operators.skew import materialize_lookup

ESCAPE_MARKER = "&;"
TURNS_PER_PART = 1024

_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format with the grammar `begin (opening text closing)*`.

    `markers` maps each known role to its opening and closing markers. Any other role uses the `other`
    markers, with its URL-encoded name on the first line, escaped the same way as the text. `reserved` lists
    additional strings that must not appear unescaped, such as special tokens that are only part of a marker.
    """

    begin: str
    markers: Mapping[str, tuple[str, str]]
    other: tuple[str, str]
    reserved: tuple[str, ...] = ()

    def __post_init__(self):
        openings = [opening for opening, _ in self._pairs()]
        if len(set(openings)) < len(openings):
            raise ValueError("every role needs an opening of its own")
        if any(
            len(control) < 2 or set(control) & set(ESCAPE_MARKER)
            for control in self._controls()
        ):
            raise ValueError(
                f"a control string needs two characters or more, and none of {ESCAPE_MARKER!r}"
            )

    def render(self, turns: Column, loss_roles: Sequence[str]) -> Column:
        """Render an array of (role, text) as a struct of `text` and `loss_spans`.

        The spans are zero-based, end-exclusive code point ranges covering the texts of `loss_roles`.
        """

        def assemble(pieces: Column) -> Column:
            offsets = exclusive_scan(
                F.transform(pieces, lambda piece: F.length(_concat_segment(piece))), add
            )
            spans = F.zip_with(pieces, offsets, loss_span)
            text = F.concat(
                F.lit(self.begin),
                F.array_join(F.transform(pieces, _concat_segment), ""),
            )
            return F.struct(
                let(text, verify_round_trip).alias("text"),
                F.array_compact(spans).alias("loss_spans"),
            )

        def loss_span(piece: Column, offset: Column) -> Column:
            start = len(self.begin) + offset + F.length(piece["head"])
            span = F.struct(
                start.alias("start"), (start + F.length(piece["body"])).alias("end")
            )
            return F.when(piece["role"].isin(list(loss_roles)), span)

        def verify_round_trip(text: Column) -> Column:
            return F.when(self.parse(text) == turns, text).otherwise(
                F.raise_error("the chat template is ambiguous")
            )

        return let(F.transform(turns, self._render_turn), assemble)

    def parse(self, text: Column) -> Column:
        """Parse rendered text into an array of (role, text), or null if it does not match the grammar."""
        return F.when(
            text.startswith(self.begin),
            let(F.substr(text, F.lit(len(self.begin) + 1)), self._parse_turns),
        )

    def _render_turn(self, turn: Column) -> Column:
        """Render a turn as `head`, `body` and `tail`, using the lowest escaping level that round-trips."""
        role = turn["role"]
        role_markers = F.try_element_at(
            nested_lit(dict(self.markers), "map<string, array<string>>"), role
        )
        tail = F.coalesce(role_markers[1], F.lit(self.other[1]))

        def escape(text: Column) -> Column:
            return F.regexp_replace(
                text,
                f"(?s)(?={self._control_pattern()}|{ESCAPE_MARKER})(.)",
                f"$1{ESCAPE_MARKER}",
            )

        def escape_and_wrap(text: Column) -> Column:
            # A control string can also span the boundary between a text and its markers.
            return F.concat(F.lit(ESCAPE_MARKER), escape(text), F.lit(ESCAPE_MARKER))

        def render_with(escape_fn: Callable[[Column], Column]) -> Column:
            head = F.coalesce(
                role_markers[0],
                F.concat(
                    F.lit(self.other[0]), escape_fn(F.url_encode(role)), F.lit("\n")
                ),
            )
            body = escape_fn(turn["text"])
            return F.struct(
                role.alias("role"),
                head.alias("head"),
                body.alias("body"),
                tail.alias("tail"),
            )

        def keep_if_round_trips(piece: Column) -> Column:
            return F.when(
                let(_concat_segment(piece), self._parse_turns) == F.array(turn), piece
            )

        return F.coalesce(
            *(
                let(render_with(escape_fn), keep_if_round_trips)
                for escape_fn in (lambda text: text, escape, escape_and_wrap)
            )
        )

    def _parse_turns(self, text: Column) -> Column:
        """Split on control strings, which must form opening/closing pairs with no text outside them."""
        pattern = self._control_pattern()
        closings = nested_lit(dict(self._pairs()), "map<string, string>")
        roles = nested_lit(
            {opening: role for role, (opening, _) in self.markers.items()},
            "map<string, string>",
        )

        def parse_turn(opening: Column, body: Column) -> Column:
            role = F.try_element_at(roles, opening)
            encoded_role = F.substring_index(body, "\n", 1)
            content = F.when(role.isNotNull(), body).otherwise(
                F.substr(body, F.length(encoded_role) + 2)
            )
            decoded_role = F.try_url_decode(unescape(encoded_role))
            return F.struct(
                F.coalesce(role, decoded_role).alias("role"),
                unescape(content).alias("text"),
            )

        def parse_tokens(tokens: Column) -> Column:
            delimiters = tokens["marks"]
            contents = tokens["gaps"]
            opening_indices = F.filter(
                F.transform(delimiters, lambda _, i: i), lambda i: i % 2 == 0
            )

            def is_closed(i: Column) -> Column:
                return (
                    F.get(delimiters, i + 1)
                    == F.try_element_at(closings, delimiters[i])
                ) & (F.get(contents, i + 2) == "")

            turns = F.transform(
                opening_indices, lambda i: parse_turn(delimiters[i], contents[i + 1])
            )
            return F.when(
                (contents[0] == "") & F.forall(opening_indices, is_closed), turns
            )

        delimiters = F.regexp_extract_all(text, F.lit(pattern), 0)
        return let(
            F.struct(delimiters.alias("marks"), F.split(text, pattern).alias("gaps")),
            parse_tokens,
        )

    def _pairs(self) -> list[tuple[str, str]]:
        return [*self.markers.values(), self.other]

    def _controls(self) -> set[str]:
        return {marker for pair in self._pairs() for marker in pair} | {
            *self.reserved,
            *filter(None, [self.begin]),
        }

    def _control_pattern(self) -> str:
        """Build a regex matching the longest control string at a position; the lookahead is only an optimization."""
        controls = sorted(
            self._controls(), key=lambda control: (-len(control), control)
        )
        first_chars = re.escape("".join(sorted({control[0] for control in controls})))
        return f"(?=[{first_chars}])(?:{'|'.join(map(re.escape, controls))})"


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    markers={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other=("[TURN]", "[/TURN]"),
)
CHATML_TEMPLATE = ChatTemplate(
    begin="",
    markers={},
    other=("<|im_start|>", "<|im_end|>\n"),
    reserved=("<|im_end|>", "<|endoftext|>"),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of conv_id, turn, role and text as conv_id, part, n_parts, text and loss_spans.

    Each conversation becomes one row with `part` 0. To bound row size, conversations with more than
    `turns_per_part` turns are sorted across tasks and split into consecutive parts, each a complete text.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role and
    text, and duplicate rows are kept as repeated turns. Rows with a null conv_id form one conversation.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    normalized_df = turns.select(
        F.to_json(F.struct("conv_id")).alias("key"),
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    sorted_rows = F.sort_array(F.collect_list(F.struct(*_TURN_SORT_COLUMNS)))
    sorted_turns = F.transform(
        sorted_rows,
        lambda row: F.struct(row["role"].alias("role"), row["text"].alias("text")),
    )
    return (
        _assign_parts(normalized_df, turns_per_part)
        .groupBy("conv_id", "part", "n_parts")
        .agg(sorted_turns.alias("turns"))
        .select(
            "conv_id",
            "part",
            "n_parts",
            F.inline(F.array(template.render(F.col("turns"), loss_roles))),
        )
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Compute counts and checksums for each conversation from its rendered texts and loss spans alone.

    `turns_sha256` hashes the role, newline, text and newline of every turn, and `loss_sha256` hashes the
    unescaped text under the loss mask. A digest cannot be combined from partial results, so all parts of
    a long conversation are shuffled to a single task here.
    """

    def extract_loss_texts(substring: SubstringFn) -> Column:
        return F.transform(
            "loss_spans", lambda span: unescape(substring(span.start, span.end))
        )

    text = F.col("text")
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    parts = formatted_df.withColumn("turns", template.parse(text)).select(
        "conv_id",
        "part",
        "n_parts",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(serialized_turns, "").alias("spelled"),
        F.array_join(with_substring_fn(text, extract_loss_texts), "").alias("masked"),
        F.length(text).cast("long").alias("formatted_chars"),
    )

    def concat_parts(column: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct("part", column)))[column], ""
        ).alias(column)

    totals = [F.sum(column).alias(column) for column in ("n_turns", "formatted_chars")]
    merged_df = (
        parts.where("n_parts > 1")
        .groupBy("conv_id")
        .agg(*totals, *map(concat_parts, ("spelled", "masked")))
    )
    return merged_df.unionByName(
        parts.where("n_parts = 1").drop("part", "n_parts")
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("spelled", 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def unescape(text: Column) -> Column:
    """Remove escape markers from a substring of a rendered turn to restore the original text."""
    return F.replace(text, F.lit(ESCAPE_MARKER), F.lit(""))


def _assign_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add `part` and `n_parts`. Row numbers are computed only for conversations with multiple parts."""
    part_counts = df.groupBy("key").agg(
        F.ceil(F.count("*") / turns_per_part).alias("n_parts")
    )
    long_convs = materialize_lookup(
        part_counts.where("n_parts > 1"), "long-conversations"
    )
    single_part_df = df.join(long_convs, "key", "left_anti").withColumns(
        {"part": F.lit(0), "n_parts": F.lit(1)}
    )
    numbered_df = (
        Sequences.of(df.join(long_convs, "key"), "key", _TURN_SORT_COLUMNS)
        .with_number("number")
        .rows
    )
    multi_part_df = numbered_df.withColumn(
        "part", F.floor((F.col("number") - 1) / turns_per_part)
    )
    return single_part_df.unionByName(multi_part_df.select(*single_part_df.columns))


def _concat_segment(piece: Column) -> Column:
    return F.concat(piece["head"], piece["body"], piece["tail"])
