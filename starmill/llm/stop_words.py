"""Stop word lists: the most common function words in English, French, German and Spanish."""

# Articles and forms of "to be" and "to have": frequent in running text, rare in menus and lists.
ARTICLES_AND_AUXILIARIES = {
    "en": "a an the is are was were be been has have had",
    "fr": "le la les un une des est sont était ont",
    "de": "der die das den dem ein eine ist sind war hat",
    "es": "el la los las un una es son fue",
}
# Conjunctions, prepositions, pronouns and negations.
CONNECTIVES = {
    "en": "and or but of to in on at by for from with as that this it not",
    "fr": "et ou mais de du à au en dans sur par pour avec que qui il ne pas",
    "de": "und oder aber von zu in im auf mit für als des sich es nicht",
    "es": "y o pero de del a al en por para con que se su lo no",
}


def _collect_words(*word_lists: dict[str, str]) -> tuple[str, ...]:
    return tuple(
        sorted(
            {
                word
                for words_by_lang in word_lists
                for words in words_by_lang.values()
                for word in words.split()
            }
        )
    )


ANCHOR_WORDS = _collect_words(ARTICLES_AND_AUXILIARIES)
STOP_WORDS = _collect_words(ARTICLES_AND_AUXILIARIES, CONNECTIVES)
