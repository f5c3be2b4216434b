"""Extract the main text of web pages with a conditional random field (CRF) that labels leaf blocks as content or not."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from spendloom.llm.chain_crf import ChainCrf, LabelledChains, feature_slots
from spendloom.llm.html_blocks import Block, parse_leaf_blocks
from spendloom.llm.html_features import JOINT_KINDS, extract_features
from spendloom.llm.html_names import Lexicon, get_name_keys
from spendloom.llm.page_labels import composed_page, marked_main_text
from spendloom.llm.tasks import map_text_batches
from spendloom.scaling.scratch import checkpoint_to_parquet

_BLOCK_SEPARATOR = "\n\n"
_BLOCKS_PER_CHAIN = 64
_MIN_PAGES = 5
_POSITION_TYPE = pa.struct(
    {"slots": pa.list_(pa.int64()), "joint": pa.int64(), "label": pa.bool_()}
)
_CHAIN_SCHEMA = pa.schema({"chain": pa.list_(_POSITION_TYPE)})


@dataclass(frozen=True)
class Extractor:
    """A lexicon of element names and the CRF that combines it with the other block features."""

    lexicon: Lexicon
    field: ChainCrf

    def main_text(self, html: str) -> str:
        """Return the text of the blocks that Viterbi decoding labels as content."""
        blocks = parse_leaf_blocks(html, self.lexicon)
        features, transitions = extract_features(blocks)
        labels = self.field.viterbi(list(map(feature_slots, features)), transitions)
        return _BLOCK_SEPARATOR.join(
            block.text for block, label in zip(blocks, labels) if label
        )


def train_extractor(
    labelled: DataFrame, *, max_chains: int = 2000, max_names: int = 50_000
) -> Extractor:
    """Train an extractor on pages with ``html`` and ``main_text``, whose blocks are separated by blank lines.

    The lexicon keeps the top ``max_names`` names by document frequency. Tasks then extract features and labels and
    split pages into chains of up to 64 blocks. The weights are fitted on at most ``max_chains`` chains, sampled by
    hash. Pages with a null in either column are ignored. Raises ``ValueError`` if no training blocks remain.
    """
    pages = checkpoint_to_parquet(labelled.select("html", "main_text").dropna())
    shares_by_name = pages.mapInArrow(
        _compute_name_shares, "name string, share double"
    ).groupBy("name")
    name_stats = shares_by_name.agg(
        F.count("*").alias("pages"), F.round(avg("share"), 6).alias("share")
    )
    top_names = (
        name_stats.where(col("pages") >= _MIN_PAGES)
        .orderBy(desc("pages"), "name")
        .limit(max_names)
    )
    lexicon = Lexicon(dict(top_names.select("name", "share").collect()))
    chains = pages.mapInArrow(
        partial(_labelled_chains, lexicon), from_arrow_schema(_CHAIN_SCHEMA)
    )
    sample = chains.orderBy(xxhash64("chain")).limit(max_chains).collect()
    if not sample:
        raise ValueError("The labelled pages have no text to learn from.")
    return Extractor(
        lexicon, LabelledChains([row.chain for row in sample]).fit(JOINT_KINDS)
    )


def extract_text(
    pages: DataFrame, model: Extractor, *, html: str = "html"
) -> DataFrame:
    """Add ``text``, the content blocks in document order separated by blank lines, and its length ``n_chars``.

    Character references are decoded, and whitespace in a block, including ``<br>``, collapses to one space. A null or
    empty page, or one without content, yields an empty string. Pages of any length or depth are parsed in full, and
    unclosed or unmatched tags are tolerated. The output is deterministic, and a block that is equally likely to be
    content or boilerplate is dropped.
    """
    return map_text_batches(
        pages, html, partial(_extract, model), "text string, n_chars long"
    )


def label_pages_from_markup(
    pages: DataFrame, limit: int = 200, *, html: str = "html"
) -> DataFrame:
    """Sample ``limit`` pages by hash, label those whose markup identifies the main text, and drop the rest."""
    sample = (
        pages.select(col(html).alias("html")).orderBy(xxhash64("html")).limit(limit)
    )
    return map_text_batches(
        sample,
        "html",
        lambda html_batch: {
            "main_text": list(map(marked_main_text, html_batch.to_pylist()))
        },
        "main_text string",
    ).dropna()


def generate_synthetic_pages(spark: SparkSession, count: int = 1200) -> DataFrame:
    """Generate labelled pages in varied layouts to train the model on uninformative markup."""

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, main_text = zip(*map(composed_page, batch["id"].to_pylist()))
            yield pa.record_batch({"html": html, "main_text": main_text})

    return spark.range(count).mapInArrow(
        generate_pages, "html string, main_text string"
    )


def _labels(blocks: list[Block], main_text: str) -> np.ndarray:
    labels = np.zeros(len(blocks), bool)
    matcher = SequenceMatcher(
        None, [block.text for block in blocks], main_text.split(_BLOCK_SEPARATOR)
    )
    for start, _, length in matcher.get_matching_blocks():
        labels[start : start + length] = True
    return labels


def _compute_name_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield, per page and ``name``, the ``share`` of elements with that name that contain main text."""
    for batch in batches:
        names, shares = [], []
        for html, main_text in zip(*batch.to_pydict().values()):
            blocks, has_main_text, labels_by_key = (
                parse_leaf_blocks(html),
                {},
                defaultdict(list),
            )
            for block, label in zip(blocks, _labels(blocks, main_text).tolist()):
                ancestor = block.element.named
                while ancestor and has_main_text.get(ancestor) not in (True, label):
                    has_main_text[ancestor], ancestor = label, ancestor.parent.named
            for element, label in has_main_text.items():
                for key in get_name_keys(element.names):
                    labels_by_key[key].append(label)
            names += labels_by_key
            shares += (sum(labels) / len(labels) for labels in labels_by_key.values())
        yield pa.record_batch(
            {
                "name": pa.array(names, pa.string()),
                "share": pa.array(shares, pa.float64()),
            }
        )


def _labelled_chains(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for html, main_text in zip(*batch.to_pydict().values()):
            blocks = parse_leaf_blocks(html, lexicon)
            labels = _labels(blocks, main_text)
            positions = [
                {"slots": feature_slots(features), "joint": transition, "label": label}
                for features, transition, label in zip(
                    *extract_features(blocks), labels.tolist()
                )
            ]
            if chains := [
                positions[start : start + _BLOCKS_PER_CHAIN]
                for start in range(0, len(blocks), _BLOCKS_PER_CHAIN)
            ]:
                yield pa.record_batch({"chain": chains}, _CHAIN_SCHEMA)


def _extract(model: Extractor, pages: pa.Array) -> dict[str, list]:
    texts = list(map(model.main_text, pages.to_pylist()))
    return {"text": texts, "n_chars": list(map(len, texts))}
