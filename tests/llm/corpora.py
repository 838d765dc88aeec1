"""Small corpora for tests. All text is synthetic; corrupt rows are intentional."""

import random
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th the an er on re ing ed nd ha at en es ou tion st".split(),
    "de": "sch ein ch ge ung keit ber ie ü ß zu ver lich pf ö tz".split(),
    "ru": "ст но то на ен ов ни ра во ко ро по пр ер ос ал".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "É\xa0É \x00 \x1c \U0001f34e 漢字",
    "12 34 !?",
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    """doc found text_hash words bits score kept spans ids n key row features template
    at hash v m root content start with.dot""".split()
)

_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})


class TextGenerator(random.Random):
    """Generates text in a synthetic language whose word frequencies follow Zipf's law."""

    def __init__(self, seed: int, language: str = "en") -> None:
        super().__init__(language)
        syllable_counts = [
            1 + (rank > 10) + (rank > 150) + rank % 2 for rank in range(3000)
        ]
        self._words = [
            "".join(self.choices(SYLLABLES[language], k=count))
            for count in syllable_counts
        ]
        self._weights = list(
            accumulate(1 / (rank + 2) for rank in range(len(syllable_counts)))
        )
        self.seed(seed)

    def words(self, count: int) -> list[str]:
        return self.choices(self._words, cum_weights=self._weights, k=count)

    def prose(self, count: int) -> str:
        return " ".join(self.words(count))


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang]) rows, adding ``CONFLICTING_COLUMN_NAMES``."""
    records = [{"lang": "en"} | dict(zip(_SCHEMA.names, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA)).coalesce(3)
    return df.select(
        "*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Enumerate ``texts`` and ``EDGE_CASE_TEXTS``, then add a duplicate of row 0 and a null-ID row."""
    return [*enumerate([*texts, *EDGE_CASE_TEXTS]), (0, texts[0]), (None, texts[-1])]


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
