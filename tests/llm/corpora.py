"""Small test corpora. All texts are synthetic, including the malformed ones."""

import random

import duckdb

SCHEMA = "doc_id long, text string"


def make_vocabulary(size=3000, seed=0):
    rng = random.Random(seed)
    syllables = [a + b for a in "bdfgklmnprstvñ" for b in "aeioué"]
    return sorted(
        {"".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(size)}
    )


WORDS = make_vocabulary()


def make_text(seed, num_words):
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def replace_random_words(text, seed, num_replacements):
    """Replace ``num_replacements`` randomly chosen words with random vocabulary words."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = rng.choice(WORDS)
    return " ".join(words)


def make_edge_case_documents():
    """Build exact, near and partial duplicates, plus null, empty, periodic and long documents."""
    shared_passage = make_text("shared", 60)
    base_text = make_text("copied", 120)
    rows = [(doc_id, make_text(doc_id, 20 + 7 * doc_id)) for doc_id in range(20)]
    rows += [
        (
            20 + n,
            f"{make_text(-n - 1, 5 * n)}\n{shared_passage}\t {make_text(-n - 50, 9)}",
        )
        for n in range(12)
    ]
    rows += [(40 + n, replace_random_words(base_text, n, n // 2)) for n in range(12)]
    return rows + [
        (60, None),
        (61, ""),
        (62, " \t\r\n\v\f"),
        (63, "one"),
        (64, "ONE"),
        (65, "one two"),
        (66, "a" * 5000),
        (67, "ab " * 300 + "end"),
        (68, "일이삼\u00a0사오 😀 " * 40),
        (69, f"{make_text('inner', 40)} then {make_text('inner', 40)}"),
        (70, "\0" * 150 + " x\x1cy\u2003z"),
        (71, " ".join(shared_passage.split()[:34])),
        (72, "  ".join(shared_passage.split()[:35]) + "\n"),
        (73, base_text.upper()),
        (74, f"{make_text('long', 40_000)} {shared_passage}"),
        (75, make_text("twice", 50)),
        (75, make_text("twice", 50)),
        (76, f"{make_text('first', 40)} {make_text('both', 40)}"),
        (76, f"{make_text('other', 45)} {make_text('both', 40)}"),
        (None, base_text),
        (None, make_text("unnamed", 50)),
        (-(2**63), make_text("lowest", 40)),
        (2**62, make_text("lowest", 40)),
    ]


def make_documents_df(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


def run_sql(folder, table, sql):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        return connection.sql(sql).to_arrow_table()
