"""Portuguese stemming as a chain of regex replacements, based on Porter's Snowball algorithm.

Suffixes are listed without accents because shoppers often omit them. Words are accent-folded beforehand, so
"devolução" and "devolucao" produce the same stem. Irregular plurals are first normalized to their
singular form, and adverbs to their adjective.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum prefixes that must remain after suffix removal. They define Snowball's R1, R2 and RV regions.
_R1 = "(?>.*?[aeiou][^aeiou])"
_R2 = _R1 * 2
_RV = "(?>.[^aeiou]+[aeiou]|[aeiou]{2,}[^aeiou]|[^aeiou][aeiou].)"

# Suffixes that form nouns, adjectives and adverbs.
_DERIVATIONAL_SUFFIXES = """
    ezas? ic[oa]s? ismos? [ai]vel istas? os[oa]s? [ai]mentos? ador(?:as?|es)? acao acoes antes? ancia
    (?:ante|[ai]vel)?mente (?:abil|ic|iv)?idades? (?:at)?iv[oa]s?
"""

# Suffixes for the three verb conjugations.
_VERB_SUFFIXES = """
    [ai]d[oa]s? [aei]ndo [aei]r(?:as?|am|ao|ei|eis|em|emos|es|des|mos|amos|ias?|iam|ieis|iamos)?
    [aei]sse(?:s|m|is|mos)? [aei]stes? ava(?:s|m|mos)? aveis ia(?:s|m|mos)? ieis [aei]mos [ae]m [aei]s [ae]is
    ei eu iu ou
"""

# Each rule is (region, suffixes, replacement). The "!" sentinel marks a stripped suffix and prevents later
# rules from matching the end of the word until the sentinel is removed.
_RULES = (
    ("..", "[ao]es", "ao"),
    ("..", "ns", "m"),
    ("..", "(?<=..[aeo])is", "l"),
    (_R1, "amente", "a"),
    (_R2, _DERIVATIONAL_SUFFIXES, "!"),
    (_R2, "logias?", "log!"),
    (_R2, "ucao ucoes", "u!"),
    (_R2, "encias?", "ente!"),
    (_RV, "(?<=e)iras?", "ir!"),
    (_RV, _VERB_SUFFIXES, "!"),
    (_RV, "(?<=c)i! os [aio]", "!"),
    ("", "!", ""),
    (_RV, "(?<=g)ue (?<=c)ie e", ""),
)


def stem(word: Column | str) -> Column:
    """Stem a lowercase, unaccented word. For example, "entrega", "entregas" and "entregue" all become "entreg"."""
    for region, suffixes, replacement in _RULES:
        word = F.regexp_replace(
            word, f"^({region}.*?)(?:{'|'.join(suffixes.split())})$", f"$1{replacement}"
        )
    return word
