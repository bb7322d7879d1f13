"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Syllables used to generate words in each synthetic language.
SYLLABLES = {
    "north": "sk ør ng va eld hu st å kj rn".split(),
    "south": "ma ci o ne lla zi tto pe gli a".split(),
    "east": "да ни ко ст во ры жи ль по ть".split(),
}
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "size count row point key index col pos words hits kind value start block rank lot "
    "_result _row _point _words _hits _digest _found _owner _base _score _repeats"
).split()


def words(num_words, seed, lang="north"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(num_words)
    ]


def generate_text(num_words, seed, lang="north"):
    return " ".join(words(num_words, seed, lang))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows(first_id=9000):
    """Build rows covering nulls in each column, empty and long texts, and duplicate rows and ids."""
    duplicate_row = (first_id + 5, generate_text(30, "twice"), "north", "web")
    return [
        (first_id, None, None, None),
        (first_id + 1, "", "north", "web"),
        (first_id + 2, " \t\n", None, "web"),
        (first_id + 3, generate_text(60_000, "long"), "north", None),
        (first_id + 4, "x" * 100_000, None, "web"),
        duplicate_row,
        duplicate_row,
        (first_id + 5, generate_text(12, "same id"), "north", "web"),
        (None, generate_text(20, "no id"), "north", "web"),
    ]


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    columns = (
        list(zip(*((*row, None, None)[:4] for row in rows), strict=True)) or [[]] * 4
    )
    types = [pa.int64(), pa.string(), pa.string(), pa.string()]
    table = pa.table(
        list(map(pa.array, columns, types)), ["doc_id", "text", "lang", "source"]
    )
    return spark.createDataFrame(table, SCHEMA).coalesce(2)


def with_conflicting_columns(df):
    """Add columns with collision-prone names, each holding its own name as its value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def assert_conflicting_columns_preserved(rows, replaced=()):
    assert rows
    for name in {*CONFLICTING_COLUMNS, "a.b"} - set(replaced):
        assert {row[name] for row in rows} == {name}
