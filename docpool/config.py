"""Configuration shared by the embedding operators."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from docpool.functions.hashing import DEFAULT_NUM_FEATURES

# Default cap of the exact vocabulary: 2^18 terms.
DEFAULT_VOCAB_SIZE = 1 << 18


@dataclass(frozen=True)
class Word2VecSettings:
    """Word2Vec training settings passed to Spark MLlib."""

    vector_size: int = 100
    min_count: int = 5
    num_partitions: int = 20
    step_size: float = 0.25
    window_size: int = 5
    max_iter: int = 1
    seed: int = 42
    max_sentence_length: int = 1000


@dataclass(frozen=True)
class EmbedConfig:
    """Which columns hold the id and the text, and which stop list applies.

    ``language`` is a Spark stop-list name such as ``english``. ``weighting``
    is ``None`` for the plain mean, ``"vocab"`` for exact-term TF-IDF and
    ``"hashed"`` for hashed TF-IDF.
    """

    id_col: str = "ad_id"
    doc_col: str = "body"
    language: str = "english"
    weighting: str | None = None
    vocab_size: int = DEFAULT_VOCAB_SIZE
    num_features: int = DEFAULT_NUM_FEATURES
    word2vec: Word2VecSettings = field(default_factory=Word2VecSettings)

    def with_(self, **kw) -> "EmbedConfig":
        return replace(self, **kw)
