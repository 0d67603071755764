"""Production settings shared by the corpus queries and the corpus pipeline."""

from tallyhouse.llm.fertility import Vocabularies
from tallyhouse.llm.tokenizing import TokenizerConfig, vocabulary_path
from tallyhouse.llm.url_templates import Rule

NUM_SHARDS = 24

URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# Matches whole words in a URL that suggest gambling, drugs, pornography or advertising.
SPAM_TERMS = r"(?i)(?<![a-z])(casino|bets|betting|poker|jackpot|pills|viagra|porn|xxx|ads|adserver|warez)(?![a-z])"

_TRAINING_VOCABULARY = "word_bpe_49k.json"


def storage_tokenization(folder: str | None = None) -> TokenizerConfig:
    """Return the tokenizer config for token files."""
    return TokenizerConfig(
        vocabulary_path(_TRAINING_VOCABULARY, folder), end_id=2, drops_spacing=True
    )


def packing_tokenization(folder: str | None = None) -> TokenizerConfig:
    """Return the tokenizer config for sequence packing."""
    return TokenizerConfig(
        vocabulary_path(_TRAINING_VOCABULARY, folder), end_id=1, drops_spacing=True
    )


def quality_vocabularies(folder: str | None = None) -> Vocabularies:
    """Return the vocabularies used to measure tokenizer fertility."""
    return Vocabularies(
        pieces=vocabulary_path("piece_bpe_32k.model", folder),
        byte_ranks=vocabulary_path("byte_bpe_multi_50k.tiktoken", folder),
    )
