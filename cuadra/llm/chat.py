"""Chat turns as training text that can be read back without loss.

Every turn is written between marks of its role. The text is then read again by a strict
parser, and while the turns found differ from the turns given, the control strings inside
the texts that conflict are escaped with one more backslash. The parser takes one backslash
away, so any text, even one made of marks, comes back as it was.

Grammar, with TEXT free of control strings that carry no backslash:

    conversation := turn*
    turn         := "<<SYS>>\\n" TEXT "\\n<</SYS>>\\n"      system
                  | "[INST] " TEXT " [/INST]"            user
                  | " " TEXT " </s>"                     assistant
                  | "<<ROLE>>" NAME "\\n" TEXT "<</ROLE>>"  any other role
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadra.llm.texts import add_text_columns
from cuadra.session import ship_package, work_dir
from cuadra.sources.tables import read_table

MARKS = {"system": ("<<SYS>>\n", "\n<</SYS>>\n"), "user": ("[INST] ", " [/INST]"), "assistant": (" ", " </s>")}
OTHER = ("<<ROLE>>", "<</ROLE>>")
CONTROL = re.compile(r"([\[<])(\\*)(/?INST\]|/?s>|<(?:SYS|ROLE)>>|</(?:SYS|ROLE)>>)")


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn between its marks, and where the text begins and ends in it."""
    if role in MARKS:
        opening, closing = MARKS[role]
    else:
        name = role.replace("\\", "\\\\").replace("\n", "\\n")
        opening, closing = f"{OTHER[0]}{escape(name)}\n", OTHER[1]
    return opening + text + closing, len(opening), len(opening) + len(text)


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn; a ValueError where the grammar is broken."""
    at = 0
    while at < len(formatted):
        role = next((r for r, (opening, _) in MARKS.items() if formatted.startswith(opening, at)), None)
        if role is not None:
            opening, closing = MARKS[role]
            begin = at + len(opening)
        elif formatted.startswith(OTHER[0], at) and (line := formatted.find("\n", at)) >= 0:
            name = unescape(formatted[at + len(OTHER[0]):line])
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], name)
            closing, begin = OTHER[1], line + 1
        else:
            raise ValueError(f"no turn starts at character {at}")
        end = begin
        while True:      # to the first control string without a backslash
            mark = CONTROL.search(formatted, end)
            if mark is None:
                raise ValueError(f"the turn at character {at} does not end")
            if not mark[2]:
                break
            end = mark.end()
        stop = mark.start() - closing.index(mark[0]) if mark[0] in closing else -1
        if stop < begin or not formatted.startswith(closing, stop):
            raise ValueError(f"a control string at character {mark.start()} is out of place")
        yield role, unescape(formatted[begin:stop])
        at = stop + len(closing)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """``render`` with just as much escaping as a faithful reading needs."""
    for inside in (text, escape(text)):
        made = render(role, inside)
        try:
            if list(parse(made[0])) == [(role, text)]:
                return made
        except ValueError:
            continue
    raise ValueError(f"no form of this turn reads back as it was: {text!r}")


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """(conversation, turn, role, formatted, loss_begin, loss_end) of every turn.

    The formatted turns of a conversation, joined in order, are its training text. The loss
    mask covers the characters from ``loss_begin`` to ``loss_end`` of an assistant's turn;
    both are 0 for other roles. Null texts and roles count as empty.
    """
    def prepare():
        def work(texts):
            made = [format_turn(*t.split("\0", 1)) for t in texts]
            return [[m[0] for m in made], [m[1] for m in made], [m[2] for m in made]]
        return work

    # A role never holds the character 0; with it, role and text travel as one column.
    named = F.translate(F.coalesce(F.col(role).cast("string"), F.lit("")), "\0", "")
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), named.alias("role"),
                        F.concat(named, F.lit("\0"), F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("both"))
    fields = [T.StructField("formatted", T.StringType()), T.StructField("loss_begin", T.LongType()), T.StructField("loss_end", T.LongType())]
    made = add_text_columns(rows, "both", fields, prepare, keep=["conversation", "turn", "role"])
    answer = F.col("role") == "assistant"
    return made.withColumns({c: F.when(answer, F.col(c)).otherwise(0) for c in ("loss_begin", "loss_end")})


DIGEST = T.StructType([T.StructField("n_turns", T.LongType()), T.StructField("turns_sha256", T.StringType()),
                       T.StructField("loss_chars", T.LongType()), T.StructField("loss_sha256", T.StringType()),
                       T.StructField("formatted_chars", T.LongType())])


class _Digest:
    def __init__(self):
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, formatted: str, begin: int, end: int) -> None:
        for role, text in parse(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode("utf-8", "replace"))
        learned = unescape(formatted[begin:end])
        self.loss.update(learned.encode("utf-8", "replace"))
        self.loss_chars += len(learned)
        self.chars += len(formatted)

    def row(self) -> list:
        return [self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars]


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader of the formatted turns finds in each conversation: number and digest of
    its turns, length and digest of the text under the loss mask, length of it all.

    The turns pass in order, one by one, so a conversation of any length needs little
    memory. Turns with equal numbers follow each other in the order of their text.
    """
    ship_package(formatted.sparkSession)
    order = ["conversation", "turn", "formatted"]
    rows = formatted.select(*order, "loss_begin", "loss_end").repartition("conversation").sortWithinPartitions(*order)
    schema = T.StructType([rows.schema["conversation"], *DIGEST.fields])
    names = schema.names

    def run(batches):
        now, digest = None, None
        for batch in batches:
            done = []
            for conversation, _, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if digest is None or conversation != now:
                    done += [[now, *digest.row()]] if digest else []
                    now, digest = conversation, _Digest()
                digest.add(*turn)
            if done:
                yield batch_of(done, batch.schema.types[0])
            kind = batch.schema.types[0]
        if digest:
            yield batch_of([[now, *digest.row()]], kind)

    def batch_of(rows, kind):
        first, *rest = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(first, kind), *map(pa.array, rest)], names=names)

    return rows.mapInArrow(run, schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Write all conversations as training text and report what is read back from it."""
    spark = turns.sparkSession
    path = f"{work_dir(spark, 'chat')}/formatted"
    format_conversations(turns).write.parquet(path)
    return read_back(spark.read.parquet(path)).withColumnRenamed("conversation", "conv_id")


def stored_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversation_digests(read_table(spark, data_dir, "conversations"))
