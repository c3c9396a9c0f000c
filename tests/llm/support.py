"""Small test corpora and reference implementations. All text is synthetic."""

import re
from collections import defaultdict
from random import Random

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ledgerloom.session import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# The operators' internal and output column names, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = """kept size hash row shard text_key serial node root lot bucket record content vector
    a.b trusted spans epoch place entry target payload captures keep_id perplexity
    doc_bytes""".split()


def table(spark, schema_ddl, rows):
    schema = StructType.fromDDL(schema_ddl)
    return create_small_dataframe(
        spark, [(*row, *[None] * (len(schema) - len(row))) for row in rows], schema
    )


def documents(spark, rows):
    return table(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("unrelated")))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_markov_text(rng: Random, num_words: int, vocab_size: int = 60) -> str:
    """Generate text from a Markov chain in which each word has a few likely successors."""
    word_id, tokens = rng.randrange(vocab_size), []
    for _ in range(num_words):
        word_id = (3 * word_id + int(rng.expovariate(0.6))) % vocab_size
        tokens.append(f"w{word_id}")
    return " ".join(tokens)


def make_edge_case_documents(long_doc_words: int = 70_000) -> list[tuple]:
    """Build rows with nulls in each column, blank and very long texts, and duplicate IDs and rows."""
    rng = Random(5)
    duplicate_row = (20, generate_markov_text(rng, 40), "en", "web")
    return [
        (1, None, "en", "web"),
        (2, "", None, None),
        (3, " \t\n\x0b\x0c\r", "en", "blank"),
        (4, "Ünï ONE two 📄", "de", "Web"),
        (5, "Ünï one TWO 📄", "de", "Web"),
        (6, "ünï one two 📄", "de", None),
        (-7, generate_markov_text(rng, long_doc_words), "en", "books"),
        (None, generate_markov_text(rng, 30), None, "web"),
        (None, duplicate_row[1], "en", "web"),
        duplicate_row,
        duplicate_row,
        (20, generate_markov_text(rng, 50), "en", "web"),
        (2**62, generate_markov_text(rng, 25), "en", "é"),
    ]


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours, component_ids = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def reference_spellings(counts):
    """Find spelling corrections by trying every single-character edit.

    Return (word, correction, root, count, neighbour count, correction count) tuples.
    """
    alphabet = set("".join(counts))
    neighbours = {}
    corrections = {}
    for word, count in counts.items():
        splits = [
            (word[:i], word[i + skip :])
            for i in range(len(word) + 1)
            for skip in (0, 1)
        ]
        edits = {
            prefix + letter + suffix
            for prefix, suffix in splits
            for letter in ("", *alphabet)
        }
        neighbours[word] = sorted(
            filter(counts.get, edits - {word}), key=lambda w: (-counts[w], w)
        )
        corrections[word] = next(
            (best for best in neighbours[word][:1] if counts[best] >= 2 * count), None
        )

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (w, c, find_root(w), counts[w], len(neighbours[w]), counts.get(c))
        for w, c in corrections.items()
    ]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
