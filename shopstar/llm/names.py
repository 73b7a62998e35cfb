"""Given names by gender and script, and invented ones to put in their place."""

from __future__ import annotations

from itertools import product

_LISTED = {
    ("female", "Latin"): """
        Abigail Ada Adela Adele Adriana Agata Agnes Agnieszka Aisha Alana Alba Alejandra Alessandra Alessia Alexandra Alexis Alice Alicia Alina Alison
        Allison Alma Amanda Amelia Amelie Amina Amy Ana Anastasia Andrea Angela Angelica Angelina Anika Anita Anja Ann Anna Annabelle Anne Annemarie
        Annette Annie Antonia Antonella Ariana Ashley Astrid Audrey Aurelia Aurora Ava Barbara Beatrice Beatriz Becky Belinda Bernadette Bernice Bertha
        Beth Bethany Betty Beverly Bianca Birgit Bonnie Brenda Bridget Brigitte Brittany Brooke Camila Camille Candice Carla Carmen Caroline Carolyn
        Catalina Caterina Catherine Cathy Cecilia Celeste Celia Chantal Charlotte Cheryl Chiara Chloe Christina Christine Cindy Claire Clara Clarissa
        Claudia Clémence Colleen Concepción Connie Constance Consuelo Cora Corinne Courtney Cristina Crystal Cynthia Dagmar Dana Daniela Danielle Daria
        Deborah Debbie Debra Deirdre Delia Denise Diana Diane Dolores Dominique Donna Dora Doreen Doris Dorothea Dorothy Edith Edna Eileen Elaine Eleanor
        Elena Eleonora Elisa Elisabeth Elise Eliza Elizabeth Ella Ellen Elsa Elsie Elvira Emilia Emily Emma Erica Erika Erin Esmeralda Esperanza Estelle
        Esther Ethel Eugenia Eva Evelyn Fabienne Fatima Felicia Fernanda Fiona Flora Florence Frances Francesca Francisca Françoise Franziska Frida
        Friederike Gabriela Gabriele Gabrielle Gail Geneviève Georgina Geraldine Gertrude Gina Gisela Giulia Gladys Glenda Gloria Greta Gretchen Guadalupe
        Gudrun Gwendolyn Hannah Hanna Harriet Hedwig Heidi Heike Helen Helena Helene Helga Henrietta Hilda Hildegard Holly Ida Ilse Imelda Ines Inge Ingrid
        Irene Irma Isabel Isabella Isabelle Jackie Jacqueline Jana Jane Janet Janice Jeanette Jeanne Jenna Jennifer Jenny Jessica Jill Joan Joanna Joanne
        Jocelyn Johanna Josephine Josefina Joyce Juana Judith Judy Julia Juliana Julie Juliette Justine Karen Karin Karina Karla Katarzyna Kate Katharina
        Katherine Kathleen Kathryn Kathy Katie Katja Katrin Kayla Kelly Kerstin Kimberly Kirsten Kristen Kristina Lara Larissa Laura Lauren Laurie Leah
        Leila Lena Leonie Leslie Leticia Lidia Lillian Linda Lindsay Lisa Liselotte Loretta Lorraine Louisa Louise Lucia Lucía Lucille Lucy Luisa Lydia
        Lynn Mabel Madeleine Madeline Magdalena Maja Malgorzata Manon Manuela Marcela Marcia Margaret Margarita Margit Margot Marguerite Maria María Mariana
        Marianne Marie Marilyn Marina Marion Marisol Marjorie Marlene Marta Martha Martina Mary Mathilde Matilda Maureen Megan Melanie Melissa Mercedes
        Meredith Mia Michaela Michelle Mildred Miranda Miriam Molly Mona Monica Monika Monique Muriel Nadia Nadine Nancy Naomi Natalia Natalie Nathalie
        Nicole Nina Noemi Nora Norma Odette Olga Olivia Ophelia Paloma Pamela Patricia Paula Paulina Pauline Peggy Penelope Petra Phyllis Pilar Priscilla
        Rachel Ramona Raquel Rebecca Regina Renate Renée Rhonda Rita Roberta Rocío Rosa Rosalie Rosemary Roxanne Ruth Sabine Sabrina Sally Samantha Sandra
        Sara Sarah Selma Shannon Sharon Sheila Shirley Sigrid Silke Silvia Simone Sofia Sofía Sonia Sonja Sophia Sophie Stacy Stefanie Stella Stephanie
        Susan Susana Susanne Suzanne Svetlana Sylvia Sylvie Tamara Tanja Tanya Tatiana Teresa Thelma Theresa Tiffany Tina Tracy Ulrike Ursula Ute Valentina
        Valeria Valerie Vanessa Vera Verena Veronica Véronique Victoria Viktoria Virginie Viviana Vivian Wanda Wendy Wilhelmina Wilma Ximena Yolanda
        Yvette Yvonne Zoe""",
    ("male", "Latin"): """
        Aaron Abdul Abraham Achim Adam Adolfo Adrian Agustín Ahmed Alain Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre Alexei Alfonso
        Alfred Alfredo Ali Allen Álvaro Ambrose Anders Andreas Andrés Andrew Andrzej Andy Angelo Anthony Antoine Anton Antonio Armando Arnaud Arnold Arthur
        Arturo Augustus Axel Barry Bartholomew Bastian Benedikt Benjamin Benoît Bernard Bernd Bernhard Bertram Björn Bob Boris Brad Bradley Brandon Brendan
        Brent Brian Bruce Bruno Bryan Byron Calvin Cameron Carl Carlos Cédric Cesar Charles Charlie Chris Christoph Christophe Christopher Clarence Claude
        Claudio Clemens Clifford Clinton Colin Conrad Cornelius Craig Curtis Cyril Damien Dan Daniel Darren Dave David Denis Dennis Derek Detlef Didier
        Diego Dieter Dietrich Dirk Dmitri Domingo Dominic Donald Douglas Duncan Dustin Dylan Eberhard Edgar Edmund Eduardo Edward Edwin Elias Elijah Emil
        Emilio Emmanuel Enrique Eric Erich Erik Ernest Ernesto Ernst Esteban Ethan Étienne Eugene Evan Fabian Federico Felipe Felix Ferdinand Fernando
        Florian Floyd Francesco Francis Francisco François Franz Fred Frédéric Frederick Friedrich Fritz Gabriel Gareth Gary Gaston Geoffrey Georg George
        Gerald Gerard Gérard Gerardo Gerhard Gilbert Giovanni Giuseppe Glenn Gonzalo Gordon Graham Greg Gregor Gregory Guido Guillaume Guillermo Günter
        Gustav Gustavo Hans Harald Harold Harry Hartmut Harvey Hassan Hector Heinrich Heinz Helmut Henri Henrik Henry Herbert Hermann Holger Horst Howard
        Hubert Hugh Hugo Ian Ibrahim Ignacio Igor Isaac Ivan Jack Jacob Jacques Jaime Jake Jakob James Jamie Jan Jared Jason Javier Jean Jean-Luc Jean-Marc
        Jean-Pierre Jeff Jeffrey Jens Jeremy Jerome Jérôme Jerry Jesse Jesús Jim Jimmy Joachim Joaquín Jochen Joe Joel Johann Johannes John Johnny Jonas
        Jonathan Jordi Jorge José Josef Joseph Joshua Juan Jules Julian Julien Julio Jürgen Justin Kai Karl Karsten Keith Ken Kenneth Kevin Klaus Konrad
        Krzysztof Kurt Kyle Lance Larry Lars Laurent Lawrence Leif Leo Leon Leonard Leonardo Leopold Leroy Lewis Liam Lloyd Lorenz Lorenzo Louis Luca Lucas
        Luciano Ludwig Luigi Luis Lukas Luke Maarten Malcolm Manfred Manuel Marc Marcel Marcello Marco Marcos Marcus Mario Markus Martin Marvin Mateo Mathias
        Mathieu Matt Matteo Matthew Matthias Maurice Mauricio Maxime Maximilian Melvin Michael Michel Miguel Mike Milan Mohamed Mohammed Morris Moritz
        Muhammad Nathan Nathaniel Neil Nelson Nicholas Nick Nicolas Nigel Niklas Nikolai Noah Norbert Norman Olaf Oleg Oliver Olivier Omar Orlando Oscar
        Oskar Otto Owen Pablo Paolo Pascal Patrick Patrice Paul Pavel Pedro Peter Philip Philipp Philippe Phillip Pierre Piotr Quentin Rafael Rainer Ralf
        Ralph Ramón Randall Randy Raoul Raphael Raúl Raymond Reginald Reinhard René Ricardo Richard Rick Roberto Robert Robin Rodney Rodrigo Roger Roland
        Rolf Roman Ronald Ronnie Rory Ross Roy Rudolf Rüdiger Rupert Russell Ryan Salvador Sam Samuel Santiago Scott Sean Sebastian Sébastien Serge Sergei
        Sergio Seth Shane Shaun Sidney Siegfried Simon Stanley Stefan Stéphane Stephen Steve Steven Stuart Sven Sylvain Ted Terence Terry Theo Theodore
        Thierry Thomas Thorsten Tim Timothy Tobias Todd Tom Tomás Tommy Tony Travis Trevor Tyler Udo Ulrich Umberto Uwe Valentin Vernon Vicente Victor
        Viktor Vincent Vincenzo Vladimir Volker Wallace Walter Warren Wayne Werner Wesley Wilfried Wilhelm William Winston Wolfgang Xavier Yann Yusuf
        Yves Zachary""",
    ("female", "Cyrillic"): """
        Агата Алевтина Александра Алёна Алина Алиса Алла Анастасия Ангелина Анжела Анна Антонина Анфиса Арина Валентина Валерия Варвара Василиса Вероника
        Виктория Галина Дарья Диана Ева Евгения Евдокия Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кира Клавдия Кристина Ксения Лариса
        Лидия Лилия Людмила Майя Маргарита Марина Мария Марта Милана Надежда Наталия Наталья Нина Оксана Олеся Ольга Полина Раиса Регина Римма Светлана
        Снежана София Софья Таисия Тамара Татьяна Ульяна Элеонора Эльвира Юлия Яна Ярослава""",
    ("male", "Cyrillic"): """
        Александр Алексей Анатолий Андрей Антон Аркадий Арсений Артём Артур Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав
        Всеволод Вячеслав Геннадий Георгий Герман Глеб Григорий Даниил Денис Дмитрий Евгений Егор Ефим Захар Иван Игорь Илья Иосиф Кирилл Константин Лев
        Леонид Макар Максим Марк Матвей Михаил Никита Николай Олег Павел Пётр Платон Роман Ростислав Руслан Савелий Семён Сергей Станислав Степан Тарас
        Тимофей Тимур Фёдор Филипп Эдуард Юрий Яков Ярослав""",
}
#: Names that are words or places too; they count as names before another capitalised word only.
_WORDS = {
    ("female", "Latin"): "Amber April Carol Carolina Chelsea Daisy Dawn Eve Faith Georgia Grace Heather Hope Iris Ivy Jasmine Joy June Lily Madison May Melody Olive Penny Rose Ruby Sue Summer Sydney Violet Virginia",
    ("male", "Latin"): "Art Austin Bill Chase Christian Chuck Dallas Dean Don Drew Frank Gene Grant Guy Jackson Jordan Lincoln Logan Mark Mason Max Miles Pat Ray Rich Rob Will",
    ("female", "Cyrillic"): "Вера Любовь",
    ("male", "Cyrillic"): "",
}
GIVEN_NAMES = {group: sorted({*names.split(), *_WORDS[group].split()}) for group, names in _LISTED.items()}
WORD_NAMES = sorted(" ".join(_WORDS.values()).split())

_SYLLABLES = {
    "Latin": ("B D F G K L M N P R S T V Z".split(), "aeiou", "lm rv nd str lgr rth sk mbr".split(), {"female": ("ila", "enna"), "male": ("ok", "urd")}),
    "Cyrillic": ("Б Д Г К Л М Н П Р С Т В".split(), "аеиоу", "лм рв нд стр".split(), {"female": ("ила", "енна"), "male": ("ок", "урд")}),
}


def _invented(gender: str, script: str) -> list[str]:
    first, vowels, middle, ends = _SYLLABLES[script]
    return ["".join(parts) for parts in product(first, vowels, middle, ends[gender])]


#: More names than GIVEN_NAMES has in each group, none of them a listed one, so that no surrogate names a person of the corpus.
SURROGATE_NAMES = {group: [n for n in _invented(*group) if n not in GIVEN_NAMES[group]] for group in GIVEN_NAMES}


def either(words: list[str]) -> str:
    """A pattern for any of the words that shares their beginnings, so that a search reads each letter once."""
    rest: dict[str, list[str]] = {}
    for word in words:
        if word:
            rest.setdefault(word[0], []).append(word[1:])
    if not rest:
        return ""
    found = "|".join(letter + either(ends) for letter, ends in rest.items())
    return f"(?:{found})" + ("?" if "" in words else "")
