"""Reference data, by script and language, for detecting and replacing person and street names."""

import unicodedata

# Common given names by script and gender. Excludes unisex names and names that are also ordinary words.
GIVEN_NAMES = {
    ("LATIN", "female"): (
        "Alice Amanda Ana Anna Barbara Carmen Catherine Chloé Claire Claudia Elena Elizabeth Emily Emma Fatima "
        "Hannah Isabel Isabelle Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie "
        "Marta Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sophie Susan Ursula"
    ).split(),
    ("LATIN", "male"): (
        "Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Christopher Daniel David François Hans Jacques James "
        "Javier John José Joseph Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael Miguel Mohammed Nicolas Paul "
        "Pedro Peter Philippe Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang"
    ).split(),
    (
        "CYRILLIC",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "CYRILLIC",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("GREEK", "female"): "Αγγελική Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία".split(),
    (
        "GREEK",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
# Honorifics, by the gender they imply.
TITLES = {
    "female": "Mrs Ms Madame Mme Mlle Frau Señora Sra Srta Госпожа Κυρία".split(),
    "male": "Mr Monsieur Herr Herrn Señor Господин Κύριος".split(),
    "given": "Dr Prof".split(),
}
# Self-introduction phrases that precede a name.
INTRODUCTION_PHRASES = [
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "mein name ist",
    "my name is",
]
# Particles that can prefix a surname.
SURNAME_PARTICLES = [
    "da",
    "de",
    "de la",
    "del",
    "di",
    "du",
    "van",
    "van den",
    "van der",
    "von",
]
# Street types. They follow the name in English, precede it in French and Spanish, and are suffixes in German.
STREET_WORDS = {
    "en": "Ave Avenue Blvd Boulevard Lane Rd Road Street".split(),
    "fr": "allée avenue boulevard chemin impasse rue".split(),
    "es": "Avenida Calle Camino Paseo Plaza".split(),
    "de": "allee gasse strasse straße".split(),
}
# Particles that can appear between the street type and the street name.
STREET_PARTICLES = "de del des du la las le les los".split()
# Consonants and vowels used to generate synthetic names and words.
CONSONANTS_AND_VOWELS = {
    "LATIN": ("bcdfghklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрстф", "аеиоу"),
    "GREEK": ("βγδζθκλμνπρτφχ", "αεηιοω"),
}
# Suffixes for synthetic given names, by script and gender.
GIVEN_NAME_SUFFIXES = {
    ("LATIN", "female"): "a",
    ("LATIN", "male"): "o",
    ("CYRILLIC", "female"): "а",
    ("CYRILLIC", "male"): "ий",
    ("GREEK", "female"): "α",
    ("GREEK", "male"): "ος",
}
# Surname suffixes that indicate gender and are therefore preserved in surrogates.
SURNAME_SUFFIXES = "ska ski ova ová ская ский ова ева ина ов ев ин ου ος ης ας".split()

GENDER_BY_NAME = {
    name.lower(): gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
GENDER_BY_TITLE = {
    title: gender for gender, titles in TITLES.items() for title in titles
}


def get_unicode_script(letter: str) -> str:
    """Return the first word of a letter's Unicode name, such as LATIN, CYRILLIC or CJK."""
    return unicodedata.name(letter, "LATIN").split()[0]
