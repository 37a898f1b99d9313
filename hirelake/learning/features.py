"""SQL expressions that extract arrays of feature names from an enriched posting."""

from hirelake.functions.sqltext import literal
from hirelake.functions.text import HAN

_TITLE_TERM = literal(f"(?=((?<![a-z0-9])[a-z0-9]+|[{HAN}]{{2}}))")

SKILLS = "transform(skills, skill -> concat('skill:', skill.skill_id))"
# Tokenize Latin text into words, and Chinese, which has no word delimiters, into character bigrams.
TITLE_TERMS = f"""transform(array_distinct(regexp_extract_all(lower(title), {_TITLE_TERM})),
                            term -> concat('title:', term))"""
