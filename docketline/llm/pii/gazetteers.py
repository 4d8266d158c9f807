"""Lowercase gazetteers for the labelers. The lists only need to be informative, not exhaustive."""

# Typical span prefixes by kind: issuer ranges, country codes, key prefixes and common given names.
PREFIXES = {
    "card": "34 35 36 37 4 51 52 53 54 55 6011 62 65".split(),
    "iban": "at be ch cz de dk es fi fr gb gr ie it lu nl no pl pt se".split(),
    "secret": "aiza akia eyj ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split(),
}
GIVEN_NAMES = """
    ahmed alice ana andreas anna antonio barbara camille carlos carmen charles daniel david elena elizabeth emily
    emma fatima francisco hans isabel jacques james jane javier jean jennifer john jorge josé joseph juan julia
    jürgen karen klaus laura linda lucía luis manuel maria marie maría mary michael michel mohammed monika
    nathalie nicolas pablo patricia paul pedro peter philippe pierre richard robert sabine sarah sophie stefan
    susan thomas ursula wei william wolfgang
""".split()

# Typical last words of a span by kind: top-level domains, street suffixes and common surnames.
LAST_WORDS = {
    "email": "com de edu es eu fr gov info io it net nl org uk".split(),
    "address": "ave avenue blvd boulevard court drive lane place rd road square st street terrace way".split(),
    "name": """
        anderson becker bernard brown chen davis dubois durand fernández fischer garcia garcía gonzález hoffmann
        johnson jones khan kim lee leroy lópez martin martínez meyer miller moreau müller nguyen patel pérez petit
        rodríguez sánchez schmidt schneider singh smith taylor wagner wang weber williams wilson
    """.split(),
}

# Placeholder values commonly used in forms and documentation.
PLACEHOLDERS = (
    "123-45-6789",
    "123-456-7890",
    "jane doe",
    "john doe",
    "lorem ipsum",
    "max mustermann",
)

# Keywords that typically precede a span of each kind, in English, French, German and Spanish.
CONTEXT_KEYWORDS = {
    "email": "contact correo courriel e-mail email kontakt mail write".split(),
    "ip": "client host ip server".split(),
    "card": "amex card carte karte kreditkarte mastercard tarjeta visa".split(),
    "phone": "call fax handy mobile móvil phone tel telefon teléfono tél téléphone".split(),
    "ssn": "security ssn taxpayer".split(),
    "iban": "account bank compte cuenta iban konto".split(),
    "secret": "bearer clave contraseña key password passwort secret token".split(),
    "address": "address adresse dirección lives resides wohnt".split(),
    "name": "dear don doña dr frau herr madame mme monsieur mr mrs ms name nom nombre signed sr sra".split(),
}

# Keywords suggesting that the following number or title identifies an object rather than a person.
NEGATIVE_CONTEXT_KEYWORDS = """
    bestellung build checksum commit factura facture hash invoice isbn md5 model order pedido release serial sha1
    sha256 sku tracking version
""".split()
