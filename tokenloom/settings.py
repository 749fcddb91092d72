"""Settings for the preparation and loading jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Names and sizes that the trainer's loader and its standard configurations expect.
SHARD_PREFIX = "hindi_shard_"
MANIFEST_NAME = "metadata.json"
PRODUCTION_SHARD_TOKENS = 100_000_000
PRODUCTION_TOKEN_BUDGET = 2_000_000_000
DOCUMENT_BATCH_SIZE = 1_000
SEQUENCE_LENGTHS = (256, 1_024, 2_048)
SHUFFLE_KEY = 42
VOCAB_SIZE = 64_014
UNKNOWN_TOKEN = 1
UNKNOWN_PIECE = "<unk>"
EOS_TOKEN = 3


def require_positive(**values: int | None) -> None:
    """Raise ``ValueError`` for the first value below 1, ignoring ``None``."""
    for name, value in values.items():
        if value is not None and value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")


@dataclass(frozen=True)
class ShardSettings:
    """Settings for storing a token stream as shards.

    Attributes:
        tokens_per_shard: number of tokens in a full shard.
        budget: stop after the shard that brings the total to this many tokens; ``None`` stores everything.
        prefix: shard file name prefix.
        keep_partial: whether to also store a partial last shard.
        document_batch: use only full batches of this many documents, matching batched single-machine
            preparation; ``None`` uses every document.
    """

    tokens_per_shard: int = PRODUCTION_SHARD_TOKENS
    budget: int | None = PRODUCTION_TOKEN_BUDGET
    prefix: str = SHARD_PREFIX
    keep_partial: bool = False
    document_batch: int | None = None

    def __post_init__(self) -> None:
        require_positive(
            tokens_per_shard=self.tokens_per_shard,
            budget=self.budget,
            document_batch=self.document_batch,
        )

    @property
    def token_limit(self) -> int | None:
        """The token budget, rounded up to a multiple of the shard size."""
        if self.budget is None:
            return None
        return -(-self.budget // self.tokens_per_shard) * self.tokens_per_shard

    def stored_tokens(self, stream_tokens: int) -> int:
        """Return the number of leading tokens written to shards for a stream of the given length."""
        storable_tokens = (
            stream_tokens
            if self.keep_partial
            else stream_tokens - stream_tokens % self.tokens_per_shard
        )
        return min(storable_tokens, self.token_limit or storable_tokens)

    def shard_count(self, stream_tokens: int) -> int:
        """Return the number of shards written for a stream of the given length."""
        return -(-self.stored_tokens(stream_tokens) // self.tokens_per_shard)


@dataclass(frozen=True)
class BatchSettings:
    """Batching settings for one training run. Field names match the ``train_runs`` columns.

    Attributes:
        sequence_length: input tokens per sample; a sample has one extra token for the last label.
        dp: number of data-parallel ranks.
        micro_batch_size: samples per micro-batch.
        accumulation: micro-batches per step and rank.
        train_steps: the last step number (1-based).
        shuffle_key: the seed that determines the sample order.
    """

    sequence_length: int
    dp: int
    micro_batch_size: int
    accumulation: int
    train_steps: int
    shuffle_key: int = SHUFFLE_KEY

    def __post_init__(self) -> None:
        require_positive(
            sequence_length=self.sequence_length,
            dp=self.dp,
            micro_batch_size=self.micro_batch_size,
            accumulation=self.accumulation,
            train_steps=self.train_steps,
        )


# The standard training configurations.
TRIAL_RUN = BatchSettings(
    sequence_length=256, dp=8, micro_batch_size=1, accumulation=4, train_steps=200
)
TEST_RUN = BatchSettings(
    sequence_length=1_024, dp=8, micro_batch_size=1, accumulation=8, train_steps=200
)
FULL_RUN = BatchSettings(
    sequence_length=2_048, dp=8, micro_batch_size=4, accumulation=8, train_steps=19_073
)
WIDE_RUN = BatchSettings(
    sequence_length=2_048, dp=8, micro_batch_size=16, accumulation=1, train_steps=38_146
)
