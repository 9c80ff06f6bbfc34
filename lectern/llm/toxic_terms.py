"""Seed word lists for toxicity scoring. Contains offensive language."""

# Insults, profanity and threats, grouped by severity weight. An ordinary insult has weight 1.
TERMS_BY_WEIGHT = {
    0.5: "bastard, crap, damn, dumb, filth, fool, freak, garbage, jerk, liar, shut up, ugly, useless, vile",
    1.0: """clown, clowns, cretin, degenerate, dimwit, disgusting, idiot, idiotic, idiots, imbecile, loser,
        losers, lowlife, moron, moronic, morons, pathetic, scum, scumbag, shit, stupid, trash, vermin,
        worthless, abschaum, dummkopf, trottel, vollidiot, abruti, crétin, imbécile, estúpido, idiota,
        imbécil""",
    1.5: """asshole, bitch, bullshit, dickhead, dumbass, fuck, fucking, go to hell, i hate you, slut, wanker,
        whore, arschloch, wichser, connard, salope, ta gueule, cabrón, gilipollas, pendejo""",
    3.0: """cunt, fuck off, fuck you, hope you die, i will kill you, kill yourself, motherfucker,
        piece of shit, subhuman, you deserve to die, hurensohn, fils de pute, hijo de puta""",
}
SEED_TERMS = {
    term.strip(): weight
    for weight, terms in TERMS_BY_WEIGHT.items()
    for term in terms.split(",")
}

# Allowlist of harmless phrases. Terms matched within these phrases are ignored.
EXCEPTION_PHRASES = (
    "april fool",
    "circus clown",
    "circus clowns",
    "clean and jerk",
    "clown fish",
    "degenerate case",
    "degenerate matrix",
    "dumb terminal",
    "empty the trash",
    "garbage collection",
    "garbage collector",
    "garbage truck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "no stupid questions",
    "not an idiot",
    "not stupid",
    "not worthless",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
    "trash collection",
    "ugly duckling",
    "winners and losers",
)

# Lowercase Cyrillic, Greek and phonetic letters, keyed by the Latin letter they or their capitals resemble.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еεё",
    "g": "ɡ",
    "h": "нһ",
    "i": "іїιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "мμ",
    "n": "η",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "у",
    "z": "ζ",
}
# Leetspeak digits and symbols, mapped to the letters they replace.
SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}
