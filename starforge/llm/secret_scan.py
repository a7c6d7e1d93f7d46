"""Secret scanning, using a trigram index to select candidate documents for each rule."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.documents import broadcast_if_small, select_id_and_text, materialize
from starforge.llm.tasks import Batches, map_texts
from starforge.llm.trigram_index import build_index, index_key, search
from starforge.llm.trigram_query import MATCH_ALL, required_trigrams

_RESULT_SCHEMA = (
    "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class Rule:
    """A regex detection rule for one kind of secret.

    Finds the leftmost non-overlapping matches of ``pattern`` under ``re.ASCII``. A match whose
    ``group`` has fewer than ``min_length`` characters is dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end of each full match whose ``group`` meets ``min_length``."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield match.span()


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials identified by their published formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"\b[Bb]earer [\w.~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s:/@]+:[^\s/@]{3,}@"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, the ``kind``, ``start`` and ``end`` of each secret found.

    Offsets are in code points and ends are exclusive. Spans are sorted by start, then rule order.
    Each rule runs only on documents containing its required trigrams, or on all documents if it
    has none. If given, ``index`` must be the output of ``build_index`` for the same documents.

    Produces one output row per input row, including duplicates and rows with a null id. An empty
    or null text has no spans, and long texts are not truncated.
    """
    queries = {
        rule_id: required_trigrams(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    unindexed_rule_ids = [
        rule_id for rule_id in queries if rule_id not in indexed_queries
    ]

    texts = select_id_and_text(docs)
    if indexed_queries:
        index_hits = search(
            build_index(docs) if index is None else index, indexed_queries
        )
        candidates = broadcast_if_small(materialize(index_hits, "secret-candidates"))
        texts = texts.join(candidates, index_key() == F.col("key"), "left").drop("key")
    else:
        texts = texts.withColumn("queries", F.lit(None).cast("array<int>"))

    def find_spans(
        text: str, candidate_rule_ids: list[int] | None
    ) -> list[tuple[str, int, int]]:
        rule_ids = [*unindexed_rule_ids, *(candidate_rule_ids or ())]
        spans = sorted(
            (start, i, end) for i in rule_ids for start, end in rules[i].spans(text)
        )
        return [(rules[rule_id].kind, start, end) for start, rule_id, end in spans]

    def scan_batches(batches: Batches) -> Batches:
        for batch in batches:
            spans = map(
                find_spans, batch["text"].to_pylist(), batch["queries"].to_pylist()
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "spans": pa.array(spans, _SPANS_TYPE)}
            )

    return map_texts(texts, scan_batches, _RESULT_SCHEMA)
