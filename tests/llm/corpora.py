"""Small test corpora. All text is synthetic."""

import hashlib
import math
import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from landfall.sources.tables import create_local_dataframe, table_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    *(
        "doc",
        "row",
        "key",
        "size",
        "rows",
        "copies",
        "fingerprint",
        "spans",
        "words",
        "labels",
    ),
    *(
        "kept",
        "n_words",
        "class_id",
        "length",
        "offset",
        "score",
        "rule",
        "host",
        "_salt",
        "a.b",
    ),
    *(
        "page",
        "payload",
        "address",
        "headers",
        "pivot",
        "floor",
        "cluster",
        "upper",
        "distance",
    ),
    *("chunk", "count", "position", "outline", "index", "id", "part", "block", "first"),
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\v\f ",
    "one",
    "two words",
    "a\u00a0b\u2003c \x00 \x1c é 字字字 🙂 İstanbul ΟΔΟΣ e\u0301",
    "same line\n\nsame line\n \nsame line\r\n\n",
    "x" * 5000,
    "y" * 40 + "a " + "y" * 40 + "b",
    "#*$%&|<> a b c a b c a b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator:
    """Generates text from short synthetic words with a Zipfian frequency distribution."""

    def __init__(
        self, seed: int, syllables: Sequence[str] = "ba ko mi tu re sa lo ne".split()
    ):
        self.random = random.Random(seed)
        self.vocabulary = [
            "".join(self.random.choices(syllables, k=1 + min(rank // 8, 3)))
            for rank in range(600)
        ]
        self.weights = [1 / (rank + 1) for rank in range(600)]

    def words(self, count: int) -> list[str]:
        return self.random.choices(self.vocabulary, self.weights, k=count)

    def line(self, word_count: int = 12) -> str:
        return " ".join(self.words(word_count))

    def lines(self, count: int) -> list[str]:
        return [self.line() for _ in range(count)]

    def altered(self, text: str, edit_count: int) -> str:
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), edit_count):
            words[index] = f"changed{self.random.randrange(10**6)}"
        return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to test name collisions.

    Rows with only `doc_id` and `text` get default `lang` and `source` values.
    """
    padded_rows = [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows]
    return with_clashing_columns(
        create_local_dataframe(spark, padded_rows, DOCUMENT_SCHEMA).repartition(3)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_documents_df(spark, enumerate(texts))


def load_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(table_path(data_dir, "documents"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_corpus_sql(query: str, data_dir: str, table_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{table_path(data_dir, table_name)}'"
        )
        return connection.sql(query).to_arrow_table()


def load_sample_vectors(data_dir: str, scale: int) -> list[tuple[int, list[int]]]:
    rows = pq.read_table(table_path(data_dir, "embeddings")).to_pylist()
    return [
        (row["vec_id"], [math.floor(scale * x) for x in row["embedding"]])
        for row in rows
    ]


def sha256_hex(value: str | Sequence[int]) -> str:
    text = value if isinstance(value, str) else ",".join(map(str, value))
    return hashlib.sha256(text.encode()).hexdigest()
