"""Stop word lists. The stop word ratio of a text helps distinguish prose from lists, labels and noise."""

# Articles, prepositions, conjunctions, pronouns and auxiliaries of each language, in alphabetical order.
_STOP_WORDS_BY_LANGUAGE = {
    "en": "a about all also an and are as at be been but by can for from had has have he her his i if in into is it "
    "its more not of on or our she so than that the their there they this to was we were when which who will with "
    "would you your",
    "de": "aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich "
    "im in ist mit nach nicht noch oder sich sie sind um und vom von vor war werden wie wir wird zu zum zur über",
    "fr": "à au aux avec ce ces cette comme dans de des du elle en est et il ils je la le les leur mais ne nous on "
    "ont ou par pas plus pour que qui sa se ses son sont sur un une vous",
    "es": "a al como con de del el en entre es esta este fue ha la las le lo los me más no o para pero por que se "
    "si sin sobre son su sus un una y ya",
}

STOP_WORDS = frozenset(
    word for words in _STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
