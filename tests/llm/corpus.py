"""Small synthetic corpora and reference implementations to test the operators against."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starload.llm.tokens import get_tokenizer_path
from tests.helpers import find_connected_components

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Output and intermediate column names used by the operators, plus some that need escaping.
CONFLICTING_COLUMN_NAMES = (
    "row item root document digest keys place rank serial ids length piece start offset sequence_id score lang_pred "
    "matches n_words n_hit contaminated n_lines n_removed kept component_id shard slot draw findings owner repository "
    "hex assign code block payload content origin others count _range _place _salt _serial a.b odd`name"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuw", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, generate_text(1, 60)),
    (1, generate_text(1, 60)),
    (1, generate_text(2, 40)),
    (2, None),
    (3, ""),
    (4, " \t\n\n "),
    (None, generate_text(3, 30)),
    (None, None),
    (-5, "One"),
    (6, "ÄÖ 東京 😀 é\x00 a\r\nb #"),
    (2**62, "\n".join(generate_text(seed, 300) for seed in range(100, 400))),
    (8, "z" * 100_000),
]


def documents(spark, rows, partitions: int = 3):
    """Create a documents DataFrame from ``(doc_id, text)`` rows."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df):
    return df.select(
        "*",
        *(
            F.create_map(F.lit("k"), F.lit(name)).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        ),
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet")
        .select(columns)
        .to_pylist()
    ]


def encode_with_reference_tokenizer(tokenizer_name: str, texts) -> list[list[int]]:
    """Encode each full text directly with the tokenizers library and append the EOS token id."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


def extract_ascii_words(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def build_shingle_set(tokens, width: int = 5) -> set[tuple]:
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    }


def least_linked(shingle_sets: dict, threshold: str) -> dict:
    """Map each key to the smallest key in its connected component, using all-pairs Jaccard similarity for the edges."""
    edges = [
        (left, right)
        for (left, left_set), (right, right_set) in combinations(
            shingle_sets.items(), 2
        )
        if not left_set.isdisjoint(right_set)
        and Fraction(len(left_set & right_set), len(left_set | right_set))
        >= Fraction(threshold)
    ]
    return {key: key for key in shingle_sets} | find_connected_components(edges)
