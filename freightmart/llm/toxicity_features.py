"""Dense feature extraction for the toxicity classifier."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_join, arrow_udf, lit, regexp_extract_all

from freightmart.llm.arrays import lengths_to_row_indices, pack_lists, slices_by_size
from freightmart.llm.lexicon import Lexicon, lookup_strengths

# Common insults in English, German, French and Spanish, used in addition to the lexicon learned from labels.
INSULTS = """
    asshole bastard bitch cretin dumb dumbass idiot idiots imbecile jerk loser losers moron morons scum stupid
    abschaum arschloch depp dummkopf trottel vollidiot
    abruti connard crétin imbécile ordure salaud
    cabrón estúpido gilipollas idiota imbécil pendejo
""".split()

# Second-person pronouns in the same languages.
SECOND_PERSON = """
    you your yours yourself u ur
    du dich dir dein deine ihr euch
    tu toi ton ta tes vous votre
    tú te ti tus usted ustedes vosotros
""".split()

# Leetspeak substitutions used in obfuscated words.
LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

# A token is a word, possibly containing such substitutions, or a single ! or ?.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]++(?:[@$!*]++[\p{L}\p{M}\p{N}]++)*+|[!?]"

_STRENGTH_LEVELS = 2.0, 3.0, 4.0, 5.0, 6.5
_NEARBY_TOKENS = 4
_BYTES_PER_BATCH = 1 << 21


def extract_tokens(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def toxicity_features(tokens: Column, lexicon: Lexicon) -> Column:
    """Return the features computed by ``measure`` as one array per text.

    Each text's tokens are passed to Python as one string, which uses far less memory than a list, and split in batches.
    """

    @arrow_udf("array<double>")
    def extract_features_udf(lines: pa.Array) -> pa.Array:
        batches = slices_by_size(pc.binary_length(lines).to_numpy(), _BYTES_PER_BATCH)
        batch_features = (
            measure(_split_lines(lines[batch]), lexicon) for batch in batches
        )
        matrix = np.vstack(
            [np.column_stack([*features.values()]) for features in batch_features]
        )
        return pack_lists(matrix.ravel(), np.full(*matrix.shape))

    return extract_features_udf(array_join(tokens, " "))


def measure(token_lists: pa.ListArray, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Compute features keyed by name, with one value per text. Rates are per token, or zero if there are no tokens."""
    lengths = token_lists.value_lengths().to_numpy()
    row_indices = lengths_to_row_indices(lengths)
    encoded = token_lists.flatten().dictionary_encode()
    vocab = encoded.dictionary
    token_ids = encoded.indices.to_numpy()

    words = pc.utf8_lower(vocab)
    is_obfuscated = pc.match_substring_regex(words, r"\pL[0-9@$!*]+\pL|^[0-9]\pL{3}")
    deobfuscated = words.filter(is_obfuscated)
    for lookalike, letter in LOOKALIKES.items():
        deobfuscated = pc.replace_substring(deobfuscated, lookalike, letter)
    strengths = lookup_strengths(words, lexicon)
    obfuscated_ids = np.flatnonzero(is_obfuscated)
    strengths[obfuscated_ids] = np.maximum(
        strengths[obfuscated_ids], lookup_strengths(deobfuscated, lexicon)
    )
    words = pc.replace_with_mask(words, is_obfuscated, deobfuscated)

    def find_positions(vocab_mask: pa.BooleanArray | np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.asarray(vocab_mask)[token_ids])

    def count(positions: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices[positions], minlength=len(lengths)).astype(float)

    def rate(positions: np.ndarray) -> np.ndarray:
        return count(positions) / np.maximum(lengths, 1)

    is_insult = np.asarray(pc.is_in(words, pa.array(INSULTS)))
    hits = {"insult": find_positions(is_insult)} | {
        f"level_{level}": find_positions(strengths >= level)
        for level in _STRENGTH_LEVELS
    }
    pronoun_positions = find_positions(pc.is_in(words, pa.array(SECOND_PERSON)))
    return {
        **{f"{name}_count": count(positions) for name, positions in hits.items()},
        **{f"{name}_density": rate(positions) for name, positions in hits.items()},
        "lexicon_density": rate(
            find_positions(is_insult | (strengths >= _STRENGTH_LEVELS[1]))
        ),
        "second_person_rate": rate(pronoun_positions),
        "second_person_proximity": rate(
            _find_tokens_near(
                find_positions(is_insult | (strengths > 0)),
                pronoun_positions,
                row_indices,
            )
        ),
        "capitals_rate": rate(
            find_positions(
                pc.and_(pc.utf8_is_upper(vocab), pc.greater(pc.utf8_length(vocab), 1))
            )
        ),
        "exclamation_rate": rate(find_positions(pc.equal(vocab, "!"))),
        "question_rate": rate(find_positions(pc.equal(vocab, "?"))),
        "obfuscation_rate": rate(find_positions(is_obfuscated)),
    }


def _split_lines(lines: pa.StringArray) -> pa.ListArray:
    """Split each line into tokens. An empty line yields an empty list."""
    token_lists = pc.split_pattern(lines, " ")
    return pc.if_else(pc.equal(lines, ""), pa.scalar([], token_lists.type), token_lists)


def _find_tokens_near(
    positions: np.ndarray, anchors: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Return the token positions within ``_NEARBY_TOKENS`` of an anchor position in the same text."""
    padded_positions, padded_anchors = (
        pos + row_indices[pos] * _NEARBY_TOKENS for pos in (positions, anchors)
    )
    window_starts = np.searchsorted(padded_anchors, padded_positions - _NEARBY_TOKENS)
    return positions[
        window_starts
        < np.searchsorted(padded_anchors, padded_positions + _NEARBY_TOKENS, "right")
    ]
