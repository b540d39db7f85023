"""Word lists for generating synthetic names and diagnoses. No entry contains a comma."""

FIRST_NAMES = """
    Abril Adrián Agustín Alba Alfonso Amalia Andrés Araceli Beatriz Benjamín Bruno Camila Carmen César Clara Damián
    Daniela Diego Elena Emilio Esteban Eva Fabián Fátima Felipe Gabriela Gonzalo Héctor Hugo Inés Irene Iván Jacinta
    Joaquín Julia Leonor Lucía Manuel Marta Mateo Nicolás Noemí Octavio Olivia Pablo Paloma Ramón Regina Rocío Rubén
    Salvador Silvia Sofía Teresa Tomás Úrsula Valeria Víctor Ximena Yolanda
""".split()

LAST_NAMES = """
    Acosta Aguilar Álvarez Arroyo Barrera Beltrán Bravo Cabrera Campos Cárdenas Castillo Cortés Delgado Domínguez
    Escobar Espinoza Farías Flores Fuentes Galván Garrido Guerrero Herrera Ibáñez Jiménez Lara León Lozano Márquez
    Medina Mejía Molina Montoya Navarro Núñez Ochoa Olvera Ortega Pacheco Peña Quintero Rangel Ríos Robles Salazar
    Sandoval Solís Tapia Trejo Urbina Valdés Vargas Vega Villalobos Yáñez Zamora Zúñiga
""".split()

SPECIALTIES = """
    Alergología Anestesiología Cardiología Dermatología Endocrinología Gastroenterología Geriatría Ginecología
    Hematología Infectología Nefrología Neumología Neurología Oftalmología Oncología Pediatría Psiquiatría Radiología
    Rehabilitación Reumatología Traumatología Urgencias Urología
""".split()

CONDITIONS = """
    Anemia Apendicitis Arritmia Bronquitis Celulitis Colecistitis Deshidratación Fractura Gastroenteritis Hipertensión
    Lumbalgia Luxación Migraña Neumonía Pancreatitis Pielonefritis Quemadura Sinusitis Trombosis Úlcera
""".split()

SEVERITIES = "leve moderada grave aguda crónica recurrente".split()

COURSES = [
    "en observación",
    "con buena evolución",
    "con fiebre persistente",
    "sin complicaciones",
    "pendiente de estudios",
    "que requiere cirugía",
    "con tratamiento intravenoso",
    "con dolor controlado",
]
