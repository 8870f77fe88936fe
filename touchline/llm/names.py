"""Common personal names and titles by script and gender, used for name detection and pseudonymization."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Script:
    """Names in one script, grouped by style, plus the letters and suffixes used to generate synthetic names."""

    consonants: str
    vowels: str
    feminine_family: str
    names: Mapping[str, str]
    endings: Mapping[str, str]


_LATIN_FAMILY_NAMES = """
    Abbott Alvarez Bauer Becker Bennett Bianchi Carter Castro Dawson Delgado Dubois Duval Ellison Ferrari Fischer
    Fletcher Fontaine Foster Garnier Gibson Harper Hartmann Herrera Holmes Jansen Keller Kramer Lambert Larsen Lawson
    Marino Medina Mercier Moreau Navarro Neumann Norris Novak Ortega Palmer Pereira Porter Ramos Richter Romano Russell
    Santos Sutton Turner Vargas Vogel Walsh Warren Weber
"""

SCRIPTS = {
    "Latin": Script(
        consonants="bcdfghjklmnprstvz",
        vowels="aeiou",
        feminine_family="(ová|ova|eva|ska)$",
        names={
            "female": """
                Aisha Alice Amanda Amelia Amy Ana Angela Anna Barbara Beatriz Camille Carmen Carol Catherine Charlotte
                Chloe Claire Claudia Deborah Diana Elena Elizabeth Emily Emma Fatima Francesca Gabriela Giulia Greta
                Hannah Helen Ingrid Isabel Isabelle Jane Jennifer Jessica Julia Julie Karen Katharina Laura Linda Lisa
                Lucía Margaret Maria María Marie Marta Mary Michelle Monika Nancy Natalie Nicole Olivia Patricia Petra
                Priya Rachel Rebecca Sabine Sandra Sara Sarah Sofia Sophie Susan Ursula Valentina Yuki
            """,
            "male": """
                Adam Ahmed Alejandro Alexander Andreas Andrew Anthony Antoine Antonio Benjamin Bob Brian Carlos Charles
                Christopher Daniel David Diego Edward Eric Felix Francisco François George Giovanni Hans Henry Hiroshi
                Ivan Jacques James Javier Jean John Jorge José Joseph Juan Jürgen Kevin Klaus Luca Luis Lukas Marco
                Matthew Michael Miguel Mohammed Nicolas Oliver Omar Pablo Paul Pedro Peter Pierre Rahul Richard Robert
                Samuel Stefan Steven Thomas William Wolfgang
            """,
            "family": _LATIN_FAMILY_NAMES,
            "feminine_family": "Dvořáková Ivanova Kowalska Lebedeva Nováková Orlova Sokolova Zielińska",
        },
        endings={
            "female": "na lia ra ssa",
            "male": "n ro s rd",
            "family": "son ton ler rez",
            "feminine_family": "rova",
        },
    ),
    "Cyrillic": Script(
        consonants="бвгдзклмнпрстф",
        vowels="аеиоу",
        feminine_family="(ова|ева|ёва|ина|ая)$",
        names={
            "female": "Анастасия Анна Дарья Екатерина Елена Ирина Людмила Мария Наталья Ольга Светлана Татьяна Юлия",
            "male": "Александр Алексей Андрей Борис Владимир Дмитрий Иван Максим Михаил Николай Павел Пётр Сергей",
            "family": "Волков Зайцев Козлов Кузнецов Лебедев Морозов Новиков Орлов Попов Смирнов Соколов Фёдоров",
            "feminine_family": "Белова Громова Егорова Ильина Крылова Макарова Никитина Романова Семёнова Титова",
        },
        endings={
            "female": "на лия слава",
            "male": "н мир слав",
            "family": "ров нин",
            "feminine_family": "рова нина",
        },
    ),
    "Greek": Script(
        consonants="βγδθκλμνπρτφ",
        vowels="αειο",
        feminine_family="(ου|η|ή|ά)$",
        names={
            "female": "Αγγελική Αικατερίνη Αναστασία Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
            "male": "Αλέξανδρος Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Παναγιώτης Χρήστος",
            "family": "Αλεξόπουλος Βλάχος Γιαννόπουλος Καραγιάννης Μακρής Παπαδάκης Παπαδόπουλος Σαμαράς",
            "feminine_family": "Αλεξοπούλου Βλάχου Γιαννοπούλου Καραγιάννη Μακρή Παπαδάκη Παπαδοπούλου Σαμαρά",
        },
        endings={
            "female": "νία λίνη",
            "male": "νός λής",
            "family": "δάκης τόπουλος",
            "feminine_family": "δάκη τοπούλου",
        },
    ),
}

TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Госпожа Κυρία",
    "male": "Mr Sir Herr Monsieur Señor Sr Господин Κύριος",
    "family": "Dr Prof",
}

# Street types, grouped by their position relative to the street name or house number.
STREET_WORDS = {
    "after_name": "Street St Avenue Ave Road Rd Boulevard Blvd Lane Drive Terrace",
    "after_number": "rue avenue boulevard impasse allée quai",
    "before_name": "Calle Avenida Paseo",
    "before_number": "Straße Strasse Weg Gasse Allee Platz",
}
