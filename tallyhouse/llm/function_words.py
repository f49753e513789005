"""Function words (stop words), which are frequent in prose but rare in lists and menus."""

# The most common articles, prepositions, conjunctions, pronouns and auxiliaries in each language.
FUNCTION_WORDS = {
    "en": "the of and to a in is that it for was on with as by at from this be are or not have "
    "but which they you we has were",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch "
    "es an werden aus er hat dass sie nach",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce "
    "il sont avec ou nous mais",
    "es": "de la que el en y a los del se las por un para con no una su al lo como más pero sus "
    "le ya o es este entre",
    "it": "di e il la che in a per un è del non con le si una i da al della",
    "pt": "de a o que e do da em um para é com não uma os no se na por mais",
    "nl": "de van het een en in is dat op te zijn voor met die niet aan er om ook als",
}

ALL_FUNCTION_WORDS = tuple(dict.fromkeys(" ".join(FUNCTION_WORDS.values()).split()))
