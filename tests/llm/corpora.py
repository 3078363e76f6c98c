"""Small test corpora. All texts and addresses are synthetic."""

import random
import re

import pyarrow.parquet as pq

from spokewise.scaling.small import create_local_df

SYLLABLES = "ka lo mi ten ur sa bel é ño ß 語".split()
COMMON_WORDS = "the of and to in is".split()
# Names that collide with the operators' own columns, plus one that requires quoting.
CONFLICTING_COLUMNS = """
    id version row key size shard slot cell position rank line lines words start stop
    spans kept ids decoded result root fingerprint digest rows total votes quality page a.b
    count lane
""".split()


def generate_text(seed, num_words, words_per_line=12):
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(COMMON_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    line_lengths = [
        min(words_per_line, num_words - start)
        for start in range(0, num_words, words_per_line)
    ]
    return "\n".join(
        " ".join(generate_word() for _ in range(length)) + "."
        for length in line_lengths
    )


def make_edge_case_rows(long_text_words=30_000):
    """Return rows with nulls, blank and very long texts, a duplicate ID and a duplicate row."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\x0b\x0c\r \n"),
        (904, "\x00 İ\u00a0x\u2028y 😀 e\u0301"),
        (905, generate_text(905, long_text_words)),
        (906, generate_text(906, 60)),
        (906, generate_text(907, 60)),
        (908, generate_text(908, 60)),
        (908, generate_text(908, 60)),
        (None, generate_text(909, 60)),
        (None, None),
    ]


def corpus(spark, rows, schema="doc_id long, text string"):
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    df = create_local_df(spark, rows, schema).repartition(3)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def table(data_dir, table_name, *columns):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def nulls_last_key(value):
    return value is None, value


def assert_extra_columns_preserved(rows, *overwritten_columns):
    assert all(
        row[name] == "extra"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_columns
    )
