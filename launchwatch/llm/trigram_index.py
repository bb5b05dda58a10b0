"""An inverted trigram index over lowercased document text, built using only the DataFrame API.

Each posting list is a bitmap over ``doc_id``, stored as one 64-bit word per non-empty block of 64 ids. This keeps
common trigrams from becoming hot keys and makes intersection a bitwise AND within each block. Rows with duplicate
ids share a bit and null ids map to id 0, which can only add false positives.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.llm.corpus import select_texts
from launchwatch.llm.trigram_query import MATCH_ALL, Query

BLOCK_OF_DOC = "shiftright(nvl(doc_id, 0), 6)"
BIT_OF_DOC = "shiftleft(1L, int(nvl(doc_id, 0) & 63))"

# Split each text into chunks of this many bytes to avoid materializing an array of all its positions.
_PIECE_BYTES = 1024


@dataclass(frozen=True)
class TrigramIndex:
    """Holds ``postings`` (``trigram``, ``block``, ``bits``) for the trigrams in ``vocabulary``, or for all if it is None.

    The postings are a regular table. If it is written sorted by trigram, a query reads only the lists it references.
    """

    postings: DataFrame
    vocabulary: frozenset[str] | None = None

    @classmethod
    def build(
        cls, docs_df: DataFrame, vocabulary: Iterable[str] | None = None
    ) -> "TrigramIndex":
        """Index the byte trigrams of every text. Bitmaps are partially aggregated before the shuffle."""
        lowercased_df = (
            select_texts(docs_df)
            .filter("octet_length(text) > 2")
            .selectExpr("doc_id", "binary(lower(text)) AS data")
        )
        trigrams_df = (
            lowercased_df.selectExpr(
                "*", f"explode(sequence(1, length(data), {_PIECE_BYTES})) AS first"
            )
            .selectExpr(
                "doc_id", f"substring(data, first, {_PIECE_BYTES + 2}) AS piece"
            )
            .selectExpr(
                "*", "explode(sequence(1, greatest(length(piece) - 2, 1))) AS at"
            )
            .selectExpr("doc_id", "string(substring(piece, at, 3)) AS trigram")
        )
        if vocabulary is None:
            trigrams_df = trigrams_df.filter(
                "is_valid_utf8(trigram) AND length(trigram) = 3"
            )
        else:
            vocabulary = frozenset(vocabulary)
            trigrams_df = trigrams_df.filter(
                f"trigram IN ({_to_sql_literals(vocabulary)})"
            )
        grouped = trigrams_df.groupBy("trigram", F.expr(f"{BLOCK_OF_DOC} AS block"))
        return cls(grouped.agg(F.expr(f"bit_or({BIT_OF_DOC}) AS bits")), vocabulary)

    def narrows(self, query: Query) -> bool:
        """Return whether the query has required trigrams and every trigram it references is indexed."""
        return query != MATCH_ALL and (
            self.vocabulary is None or query.trigrams() <= self.vocabulary
        )

    def candidates(self, queries: Sequence[Query]) -> DataFrame:
        """Return each ``block`` that matches any query, with ``bitmaps`` of its matching documents, one per query."""
        trigrams = sorted(frozenset().union(*(query.trigrams() for query in queries)))
        columns = {trigram: f"list_{i}" for i, trigram in enumerate(trigrams)}

        def to_bitwise_sql(term: Query | str) -> str:
            if isinstance(term, str):
                return columns[term]
            return f"({(' & ' if term.needs_all else ' | ').join(sorted(map(to_bitwise_sql, term.terms)))})"

        agg_exprs = (
            F.expr(
                f"bit_or(if(trigram = {_to_sql_literals([trigram])}, bits, 0)) AS {columns[trigram]}"
            )
            for trigram in trigrams
        )
        blocks_df = (
            self.postings.filter(f"trigram IN ({_to_sql_literals(trigrams)})")
            .groupBy("block")
            .agg(*agg_exprs)
        )
        match_exprs = list(map(to_bitwise_sql, queries))
        return blocks_df.filter(f"({' | '.join(match_exprs)}) != 0").selectExpr(
            "block", f"array({', '.join(match_exprs)}) AS bitmaps"
        )


def _to_sql_literals(trigrams: Iterable[str]) -> str:
    return (
        ", ".join(
            f"string(X'{trigram.encode().hex()}')" for trigram in sorted(trigrams)
        )
        or "NULL"
    )
