"""Dense feature extraction for the toxicity classifier."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hirelake.llm.words import TokenizedTexts, split_words

# Common English insults, matched regardless of the training labels.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumb",
    "dumbass",
    "fool",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "ugly",
    "worthless",
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you",
    "your",
    "yours",
    "yourself",
    "youre",
    "u",
    "ur",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "ton",
    "vous",
    "votre",
    "tú",
    "usted",
    "ustedes",
    "vosotros",
)
# Characters substituted for letters to evade filters.
HOMOGLYPHS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

# Words are looked up by their full spelling and by stems (prefixes) of these lengths.
STEM_LENGTHS = (4, 5, 6, 7)
# Minimum strengths that split the learned lexicon into nested tiers.
STRENGTH_TIERS = (0.15, 0.3, 0.5, 0.7, 0.85)

_PROXIMITY_WINDOW = 4
_OBFUSCATION_PATTERN = r"\pL[0134578@$*#_.\-]+\pL"
_REPEATED_LETTER_PATTERN = "(?i)" + "|".join(
    f"{letter}{{3}}" for letter in "aeiouyhrsz"
)


@dataclass(frozen=True)
class Lexicon:
    """Terms and their strengths, from 0 (no evidence of toxicity) to 1 (certainly toxic)."""

    terms: pa.Array
    strengths: np.ndarray

    def strength_of(self, spellings: pa.Array) -> np.ndarray:
        """Return the maximum term strength for each normalised spelling."""
        term_indices = (
            pc.index_in(extract_terms(spellings), self.terms).fill_null(-1).to_numpy()
        )
        strengths = np.append(self.strengths, 0.0)[term_indices]
        return strengths.reshape(len(STEM_LENGTHS) + 1, len(spellings)).max(axis=0)


def normalize_spellings(words: pa.Array) -> pa.Array:
    """Lowercase words, replace homoglyphs with letters and remove all other non-letters."""
    words = pc.utf8_trim(pc.utf8_lower(words), ".,;:!?\"'()")
    non_alpha = pc.invert(pc.utf8_is_alpha(words))
    cleaned = pc.replace_substring_regex(
        words.filter(non_alpha), r"^\PL+$|\PL{3,}$", ""
    )
    for homoglyph, letter in HOMOGLYPHS.items():
        cleaned = pc.replace_substring(cleaned, homoglyph, letter)
    return pc.replace_with_mask(
        words, non_alpha, pc.replace_substring_regex(cleaned, r"\PL+", "")
    )


def extract_terms(spellings: pa.Array) -> pa.Array:
    """Return all full spellings with a "." end marker, then their stems grouped by stem length."""
    end_marker, separator = (pa.scalar(text, spellings.type) for text in (".", ""))
    whole_words = pc.binary_join_element_wise(spellings, end_marker, separator)
    stems = (pc.utf8_slice_codeunits(whole_words, 0, length) for length in STEM_LENGTHS)
    return pa.concat_arrays([whole_words, *stems])


def extract_named_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Compute lexicon density, second-person proximity, style and obfuscation features per text."""
    words = split_words(texts)
    spellings = normalize_spellings(words.vocabulary)

    def match_words(word_list: tuple[str, ...]) -> np.ndarray:
        return pc.is_in(spellings, pa.array(word_list)).to_numpy(zero_copy_only=False)[
            words.codes
        ]

    is_insult = match_words(INSULTS)
    is_second_person = match_words(SECOND_PERSON)
    strengths = np.maximum(lexicon.strength_of(spellings)[words.codes], is_insult)
    is_offensive = strengths >= np.median(STRENGTH_TIERS)
    is_obfuscated = words.matching(_OBFUSCATION_PATTERN)

    def count_hits(mask: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners[mask], minlength=len(texts))

    hits = {
        f"terms from {tier}": count_hits(strengths >= tier) for tier in STRENGTH_TIERS
    }
    hits["insults"] = count_hits(is_insult)
    style_masks = {
        "second person": is_second_person,
        "capitals": words.matching(r"\p{Lu}\p{Lu}"),
        "exclamation": words.matching(r"[!?]"),
        "punctuation run": words.matching(r"[!?*#@$%&]{2}"),
        "stretching": words.matching(_REPEATED_LETTER_PATTERN),
        "disguise": is_obfuscated,
    }
    n_words = np.maximum(words.counts, 1)
    return {
        **hits,
        **{f"density of {name}": n / n_words for name, n in hits.items()},
        # Discount the first hit, which can occur by chance even in a short text.
        **{
            f"density of further {name}": (n - (n > 0)) / n_words
            for name, n in hits.items()
        },
        "aimed at the reader": count_hits(
            _proximity_mask(words, is_offensive, is_second_person)
        ),
        "disguised insults": count_hits(is_offensive & is_obfuscated),
        **{
            f"{name} rate": count_hits(mask) / n_words
            for name, mask in style_masks.items()
        },
    }


def _proximity_mask(
    words: TokenizedTexts, target: np.ndarray, context: np.ndarray
) -> np.ndarray:
    """Mark target words that have a context word within the proximity window in the same text."""
    indices = np.flatnonzero(target)[:, None]
    windows = np.clip(
        indices + np.arange(-_PROXIMITY_WINDOW, _PROXIMITY_WINDOW + 1),
        0,
        len(target) - 1,
    )
    mask = np.zeros_like(target)
    mask[target] = (
        context[windows] & (words.owners[windows] == words.owners[indices])
    ).any(axis=1)
    return mask
