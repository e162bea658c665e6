"""Common given names and surnames of several languages."""

GIVEN_NAMES = frozenset(
    """
Aaron Abdul Abigail Adam Ahmed Aisha Alan Albert Alejandro Alex Alexander Alexandra Alice Ali Alicia Amanda Amir Amy Ana Andrea Andreas Andrew Angela Anita Anna Anne
Anthony Antonio Arthur Ashley Barbara Beatriz Benjamin Bernard Betty Bianca Brandon Brenda Brian Bruno Camille Carla Carlos Carmen Carol Caroline Catherine Charles
Charlotte Chloe Chris Christian Christina Christine Christopher Claire Clara Claudia Cristina Cynthia Daniel Daniela David Deborah Dennis Diana Diego Dmitri Donald Donna
Dorothy Edward Elena Elisa Elizabeth Emily Emma Eric Erik Esther Ethan Eva Evelyn Fatima Felix Fernando Florian Frances Francesco Francisco Frank Frederick Gabriel Gary
George Gerald Giovanni Giulia Gloria Grace Greg Gregory Hannah Hans Harold Harry Hassan Heather Helen Helena Henry Hiroshi Hugo Ibrahim Igor Ingrid Irene Isabel Isabella
Ivan Jack Jacob James Jan Jane Janet Jason Javier Jean Jeffrey Jennifer Jeremy Jessica Jin Joan John Jonathan Jorge Jose Joseph Joshua Joyce Juan Judith Julia Julie Julien
Justin Karen Karl Katarzyna Katherine Kathleen Keith Kelly Kenji Kenneth Kevin Khalid Kimberly Klaus Larry Lars Laura Lauren Laurent Leon Leonardo Linda Lisa Louis Louise
Luca Lucas Lucia Luis Lukas Magdalena Manuel Marco Margaret Maria Marie Mario Mark Marta Martin Mary Mateo Matthew Maurice Max Megan Mei Melissa Michael Michelle Miguel
Mohamed Mohammed Monica Nancy Natalia Natalie Nathan Nicholas Nicolas Nicole Nina Noah Nora Oliver Olivia Olga Omar Oscar Pablo Pamela Patricia Patrick Paul Paula Pedro
Peter Philip Pierre Priya Rachel Rafael Rahul Raj Ralph Raymond Rebecca Ricardo Richard Robert Roberto Roger Ronald Rosa Roy Russell Ruth Ryan Samantha Samuel Sandra Sara
Sarah Scott Sean Sergio Sharon Simon Sofia Sophia Sophie Stefan Stephanie Stephen Steven Susan Svetlana Sven Sylvia Teresa Terry Theresa Thomas Timothy Tobias Tyler Ursula
Valentina Vanessa Victor Victoria Vincent Virginia Vladimir Walter Wei William Wolfgang Yusuf Yuki Yvonne Zachary Zoe
""".split()
)
SURNAMES = frozenset(
    """
Adams Aguilar Ahmed Alexander Ali Allen Alvarez Anderson Andersson Bailey Baker Barnes Bauer Becker Bell Bennett Bernard Bianchi Brooks Brown Bryant Butler Campbell Carter
Castillo Castro Chan Chavez Chen Choi Clark Cohen Coleman Collins Colombo Cook Cooper Cox Cruz Davis Delgado Diaz Dubois Durand Edwards Ellis Esposito Evans Fernandez
Ferrari Fischer Fisher Flores Foster Fournier Garcia Gibson Gomez Gonzales Gonzalez Graham Gray Green Griffin Gupta Gutierrez Hall Hamilton Hansen Harris Harrison Hayes
Henderson Hernandez Herrera Hill Hoffmann Howard Huang Hughes Ivanov Jackson Jansen James Jenkins Jensen Jimenez Johansson Johnson Jones Jordan Kaiser Kelly Khan Kim King
Klein Kowalski Kumar Lambert Larsen Laurent Lee Leroy Lewis Li Lin Liu Long Lopez Marino Martin Martinez Mason Mayer Medina Mendoza Meyer Miller Mitchell Mohamed Moore
Morales Moreau Moreno Morgan Morris Muller Murphy Murray Myers Nelson Nguyen Nielsen Novak Nowak Olsen Olson Ortiz Owens Park Parker Patel Patterson Perez Perry Peters
Petersen Peterson Petit Petrov Phillips Powell Price Ramirez Ramos Reed Reyes Reynolds Ricci Richard Richardson Richter Rivera Robert Roberts Robinson Rodriguez Rogers
Romano Romero Ross Rossi Roux Ruiz Russell Russo Sanchez Sanders Santos Sato Schmidt Schneider Schroeder Schulz Scott Sharma Silva Simmons Simon Singh Smirnov Smith Stewart
Sullivan Suzuki Svensson Takahashi Tanaka Taylor Thomas Thompson Torres Tran Tucker Turner Vargas Vasquez Wagner Walker Wallace Wang Ward Washington Watanabe Watson Weber
Wells West White Williams Wilson Wolf Wong Wood Woods Wright Wu Yamamoto Yang Young Zhang Zhao Zhou Zimmermann
""".split()
)
