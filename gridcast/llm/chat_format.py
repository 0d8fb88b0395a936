"""Chat records of different layouts as canonical turns, and the text a chat model is trained on.

A record's layout is known by a fingerprint: the hash of its nested field paths. Each known
fingerprint has a declarative mapping to turns. All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"
#: Field paths of a record, in the order of their names, with the fields to read and the SQL that makes turns of them.
LAYOUTS = {
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>": (
        "messages array<struct<role: string, content: string>>", "transform(_record.messages, m -> struct(m.role as role, m.content as text))"),
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>": (
        "conversations array<struct<`from`: string, value: string>>",
        "transform(_record.conversations, "
        "m -> struct(case m.`from` when 'human' then 'user' when 'gpt' then 'assistant' else m.`from` end as role, m.value as text))"),
    "OBJECT<prompt, response>": (
        "prompt string, response string", "array(struct('user' as role, _record.prompt as text), struct('assistant' as role, _record.response as text))"),
    "OBJECT<instruction, output>": (
        "instruction string, output string", "array(struct('user' as role, _record.instruction as text), struct('assistant' as role, _record.output as text))"),
    "OBJECT<prompt, response, system>": (
        "system string, prompt string, response string",
        "array(struct('system' as role, _record.system as text), struct('user' as role, _record.prompt as text), "
        "struct('assistant' as role, _record.response as text))"),
}
#: Bytes of a record up to which a variant surely holds it; of a longer one only the shape is made a variant.
WHOLE = 20_000_000
#: Texts of any length are read. What can't be read is an error, as its layout is known by then.
READ = "map('mode', 'FAILFAST', 'maxStringLen', '2147483647')"
#: A key with its colon, or the quotes of any other string.
STRING = r'("(?:[^"\\]++|\\.)*+"\s*+:)|(")(?:[^"\\]++|\\.)*+(")'
#: Turns summed up, and characters cut off, in one go.
BLOCK, CUT = 500, 4096
#: A turn is OPEN role CLOSE text END. In a text, each "<|" gets a second bar, so that no mark can stand there.
OPEN, CLOSE, END = "<|turn:", "|>", "<|end|>"


def field_paths(record: Column) -> Column:
    """The nested field names of a variant, without the types of their values."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!ARRAY<|OBJECT<)[A-Z_]+(\([0-9, ]+\))?", "")


def canonical_turns(records: DataFrame, layouts: dict[str, tuple[str, str]] | None = None, record_col: str = "record") -> DataFrame:
    """``records`` with ``turns``, an array of role and text, in place of the JSON text in ``record_col``.

    ``layouts`` maps field paths to a schema and to SQL over the fields read by it, ``_record``. A record
    that is null, isn't JSON, repeats a key or has no known layout gets null turns. One of more than WHOLE
    bytes that can't be read is an error instead. Other columns stay as they are.
    """
    record = F.col(record_col)
    shape = F.when(F.octet_length(record) > WHOLE, F.parse_json(F.regexp_replace(record, STRING, "$1$2$3"))).otherwise(F.try_parse_json(record))
    turns = F.lit(None).cast(TURNS)
    for paths, (fields, mapping) in (LAYOUTS if layouts is None else layouts).items():
        read = F.expr(f"transform(array(from_json(_json, '{fields}', {READ})), _record -> {mapping})[0]")
        turns = F.when(F.col("_layout") == F.xxhash64(F.lit(paths)), read.cast(TURNS)).otherwise(turns)
    return (records.withColumn("_json", record).withColumn("_layout", F.xxhash64(field_paths(shape)))
            .withColumn("turns", turns).drop("_json", "_layout", record_col))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once even where a lambda function repeats it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sums_before(sizes: Column) -> Column:
    """For each of ``sizes`` the sum of those before it. By blocks, as each append copies its array."""
    def running(values: Column) -> Column:
        start = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(values, start, lambda done, size: F.struct((done.total + size).alias("total"),
                                                                      F.array_append(done.before, done.total).alias("before")))

    def joined(blocks: Column) -> Column:
        return F.flatten(F.zip_with(blocks, running(blocks.total).before, lambda block, begin: F.transform(block.before, lambda at: at + begin)))

    def by_blocks(sizes: Column) -> Column:
        first = F.sequence(F.lit(1), F.greatest(F.size(sizes), F.lit(1)), F.lit(BLOCK))
        return _with(F.transform(first, lambda i: running(F.slice(sizes, i, BLOCK))), joined)

    return _with(sizes, by_blocks)


def _escaped(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def _unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _role(role: Column) -> Column:
    return F.replace(F.replace(F.coalesce(role, F.lit("")), F.lit("%"), F.lit("%25")), F.lit("|"), F.lit("%7C"))


def format_chats(chats: DataFrame) -> DataFrame:
    """``chats`` with ``formatted``, the text to train on, and ``loss``, its parts that count.

    loss lists start and length, in characters from 0, of the assistant's texts. A null role or
    text is empty. Null turns give a null text, no turns an empty one.
    """
    part = F.transform("turns", lambda t: F.struct(F.concat(F.lit(OPEN), _role(t.role), F.lit(CLOSE)).alias("head"),
                                                   _escaped(F.coalesce(t.text, F.lit(""))).alias("text"), (t.role == "assistant").alias("counts")))
    begins = _sums_before(F.transform("_parts", lambda p: F.length(p["head"]) + F.length(p["text"]) + len(END)))
    span = lambda p, begin: F.when(p["counts"], F.struct((begin + F.length(p["head"])).alias("start"), F.length(p["text"]).alias("length")))
    return (chats.withColumn("_parts", part)
            .withColumn("formatted", F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["text"], F.lit(END))), ""))
            .withColumn("loss", F.array_compact(F.zip_with("_parts", begins, span))).drop("_parts"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as they were."""
    pieces = F.split(formatted, r"<\|end\|>")

    def turn(piece: Column) -> Column:
        close = F.position(F.lit(CLOSE), piece)
        role = F.substr(piece, F.lit(len(OPEN) + 1), close - len(OPEN) - 1)
        role = F.replace(F.replace(role, F.lit("%7C"), F.lit("|")), F.lit("%25"), F.lit("%"))
        return F.struct(role.alias("role"), _unescaped(F.substr(piece, close + len(CLOSE))).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def loss_text(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, one after the other, as they were before escaping.

    The text is cut up first, so that a span isn't searched for from the beginning of a long one.
    """
    def texts(cuts: Column) -> Column:
        def text(s: Column) -> Column:
            first = F.floor(s.start / CUT).cast("int")
            around = F.transform(F.sequence(first, F.floor((s.start + s.length) / CUT).cast("int")), lambda i: F.get(cuts, i))
            return _unescaped(F.substr(F.array_join(around, ""), s.start % CUT + 1, s.length))
        return F.transform(loss, text)

    return F.array_join(_with(F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{CUT}}}"), F.lit(0)), texts), "")


def chat_digests(records: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What each formatted chat holds, read back from its text.

    Columns: id_col, n_turns, turns_sha256 (role, line end, text, line end of each turn),
    loss_chars and loss_sha256 (all text under the loss mask), formatted_chars. A record of
    unknown layout has nulls.
    """
    chats = format_chats(canonical_turns(records.select(id_col, "record")))
    turns, loss = read_turns(F.col("formatted")), loss_text(F.col("formatted"), F.col("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return (chats.select(id_col, turns.alias("turns"), loss.alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
            .select(id_col, F.when(F.col("turns").isNotNull(), F.size("turns")).cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
