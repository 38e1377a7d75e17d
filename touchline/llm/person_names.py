"""Reference data for detecting person names and generating their surrogates."""

# Common given names by script and gender. A surrogate is drawn from the same list as the original name.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        alice amanda angela anna barbara brigitte camille carmen catherine charlotte claudia elena elizabeth emily
        emma fatima giulia hannah helen ingrid isabel jane jennifer jessica julia karen katharina laura linda lisa
        lucía margaret maria maría marie mary monika nathalie olivia patricia priya sarah sofia sophie susan ursula
    """.split(),
    (
        "latin",
        "male",
    ): """
        ahmed alejandro andreas andrew anthony antonio bob carlos charles christopher daniel david diego françois
        george giovanni hans henry jacques james javier john jorge josé joseph juan jürgen klaus luis manuel marco
        matthew michael miguel mohammed nicolas paul pedro peter pierre rahul richard robert stefan thomas william
    """.split(),
    (
        "cyrillic",
        "female",
    ): "анастасия анна екатерина елена ирина мария наталья ольга светлана татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей".split(),
    (
        "greek",
        "female",
    ): "αικατερίνη βασιλική γεωργία δήμητρα ελένη μαρία σοφία".split(),
    (
        "greek",
        "male",
    ): "γεώργιος γιάννης δημήτρης κωνσταντίνος νίκος παναγιώτης χρήστος".split(),
}

# Honorifics that precede a name; the abbreviated ones may end in a period.
ABBREVIATED_TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Sr", "Sra", "Mme", "Mlle")
FULL_TITLES = (
    "Miss",
    "Herr",
    "Frau",
    "Monsieur",
    "Madame",
    "Señor",
    "Señora",
    "Господин",
    "Госпожа",
)

# Gendered suffixes of family names and patronymics, longest first. Surrogates preserve them.
GENDERED_ENDINGS = """
    dóttir ская ский овна евна ович евич ski ska ová ova eva son ова ева ина ov ev ов ев ин ος ου ης ας
""".split()

# Vowels and consonants used to generate synthetic names, by script.
ALPHABETS = {
    "LATIN": ("aeiou", "bcdfghklmnprstvz"),
    "CYRILLIC": ("аеиоу", "бвгдзклмнпрстфх"),
    "GREEK": ("αεηιοω", "βγδζθκλμνπρτφχ"),
}
