"""Given names by script and gender.

Names that are also common words or places (Will, Mark, April, Jordan) are
left out; people called so are found by what stands around the name.
"""

GIVEN = {
    ("latin", "f"): """
        Aaliyah Abigail Adriana Agnes Agnieszka Aisha Alejandra Alessandra Alexandra Alice Alicia Alina Aline Alison Amanda
        Amelia Amina Amira Amy Ana Anastasia Andrea Angela Angelica Angelina Anita Anja Anna Anne Annette Annika Antonia
        Aoife Ashley Astrid Aurelie Ayesha Ayşe Barbara Beata Beatrice Beatriz Bernadette Bianca Birgit Bridget Brigitte
        Brittany Camila Camille Carla Carmen Carol Caroline Catherine Cecilia Celine Chantal Charlotte Chiara Chiamaka
        Christina Christine Ciara Claire Clara Claudia Colette Cristina Cynthia Daniela Danielle Deborah Debra Deepika Denise
        Diana Divya Dominika Donna Dorota Dorothy Ebony Edith Eileen Ekaterina Elaine Eleanor Elena Elif Elisa Elisabeth
        Elise Elizabeth Ella Ellen Eloise Elsa Emilia Emily Emine Emma Erika Esmeralda Esther Eugenia Eva Evelyn Fabiola
        Fatima Fatma Fernanda Fiona Francesca Franziska Frida Friederike Gabriela Gabrielle Genevieve Gertrude Giovanna Giulia
        Gloria Greta Gudrun Guadalupe Hannah Hanna Heather Heidi Heike Helen Helena Helga Hiroko Ines Ingrid Irena Irene Irina
        Isabel Isabella Isabelle Ivana Jacqueline Jana Jane Janet Janice Jasmine Jelena Jennifer Jessica Joan Joanna Johanna
        Josefina Josephine Joyce Juana Judith Julia Juliana Julie Juliette Kamala Karen Karin Katarzyna Katharina Katherine
        Kathleen Kathryn Katja Kavita Kayla Keiko Kelly Khadija Kimberly Kirsten Kristin Lakshmi Larissa Latoya Laura Lauren
        Leila Lena Leticia Lina Linda Lisa Lorena Louise Lucia Lucie Luisa Lydia Madeleine Madison Magdalena Malgorzata Manon
        Margaret Margarita Maria María Mariam Mariana Marie Marina Marion Marta Martha Martina Mary Maryam Mathilde Matilda
        Meera Megan Melanie Melissa Mercedes Michelle Mildred Monica Monika Monique Nadia Nadine Nancy Naomi Natalia Natalie
        Natasha Neha Ngozi Nicole Nina Noor Olga Olivia Paloma Pamela Patricia Paula Pauline Petra Pilar Pooja Priya Priyanka
        Rachel Raquel Rebecca Regina Renata Renate Rita Roberta Rocio Rosa Rosalind Roxanne Sabine Sabrina Samantha Samira
        Sandra Sara Sarah Saskia Shanice Sharon Shirley Silvia Simone Sinead Siobhan Sofia Sofía Sonia Sophia Sophie Stefanie
        Stephanie Sunita Susan Susana Susanne Suzanne Svetlana Sylvie Tamara Tanja Tatiana Teresa Theresa Tiffany Ursula Ute
        Valentina Valerie Vanessa Vera Veronica Veronika Victoire Virginie Vivian Wanda Wendy Xiomara Yasmin Yolanda Yoko Yuki
        Yvonne Zainab Zeynep Zoe Zofia Zuzana""".split(),
    ("latin", "m"): """
        Aaron Abdul Abdullah Abraham Adam Adrian Ahmed Ahmet Alan Albert Alberto Alejandro Alessandro Alexander Alexandre
        Alexei Alfonso Alfred Ali Amit Anders Andre Andreas Andrei Andrew Andrzej Angus Anil Anthony Antoine Anton Antonio
        Arjun Armando Arnaud Arthur Arturo Arun Ashok Axel Babatunde Baptiste Barry Bartosz Benjamin Bernard Bernd Bilal Björn
        Boris Brandon Brian Bruno Carlos Cedric Cesar Charles Chidi Chinedu Christoph Christophe Christopher Clemens Colin
        Connor Craig Cristian Damien Daniel David Deepak Dennis Derek Diego Dieter Dimitri Dinesh Dirk Dmitri Dominik Donald
        Douglas Duncan Dylan Eduardo Edward Edwin Elijah Emeka Emil Emilio Emmanuel Enrique Eric Erik Ernst Esteban Ethan
        Étienne Eugene Fabian Farhan Felipe Felix Fernando Filip Florian Francesco Francisco François Franz Frederic Frederick
        Friedrich Gabriel Ganesh Gareth Gary Geoffrey Georg George Gerald Gerard Gerhard Gianluca Giovanni Giuseppe Gonzalo
        Graham Gregory Grzegorz Guillaume Guillermo Gustavo Günter Hamza Hans Harald Haruto Harold Hassan Hector Heinrich
        Heinz Helmut Henri Henrik Henry Herbert Hiroshi Howard Hugo Hussein Ian Ibrahim Ignacio Igor Imran Isaac Ismail Ivan
        Jacob Jacques Jakub James Jamal Jan Javier Jeffrey Jens Jeremy Jerome Jerzy Jesús Joachim Joao João Joaquin Joel Johan
        Johannes John Jonas Jonathan Jorge José Jose Joseph Joshua Juan Julian Julien Julio Jürgen Justin Kamal Karl Keith
        Kenneth Kenji Kevin Khalid Klaus Kofi Krzysztof Kumar Kunal Kurt Kwame Kyle Lars Laurent Lawrence Leonard Leonardo
        Leroy Liam Lorenzo Louis Luca Lucas Ludwig Luis Lukas Maciej Magnus Mahmoud Malcolm Malik Manfred Manuel Marcel Marcin
        Marco Marcos Marcus Marek Mario Markus Martin Mateusz Mathieu Matteo Matthew Matthias Maurice Mauricio Maximilian
        Mehmet Michael Michal Michel Miguel Mikhail Mohamed Mohammad Mohammed Moritz Muhammad Mustafa Nathan Nicholas Nicolas
        Niels Nikhil Nikolai Norbert Olaf Oleg Oliver Olivier Olumide Omar Oscar Oskar Otto Pablo Pascal Patrick Paul Pavel
        Pawel Pedro Peter Philip Philipp Philippe Pierre Piotr Rafael Rahul Rajesh Ralf Ralph Ramón Raphael Rashid Raúl Ravi
        Raymond Reinhard Ricardo Richard Robert Roberto Rodrigo Roger Rohan Roland Ronald Rüdiger Russell Ryan Salvador Samuel
        Sandeep Sanjay Santiago Satoshi Scott Sean Sebastian Sergei Sergio Siegfried Simon Stanislaw Stefan Stephen Steven
        Stuart Sunil Suresh Sven Takashi Tariq Terrence Theodor Theodore Thiago Thierry Thomas Timothy Tobias Tomasz Tomás
        Tyrone Ulrich Umar Uwe Vicente Victor Vijay Vikram Vincent Vladimir Walter Werner Wilhelm William Wolfgang Xavier Yann
        Yiannis Yusuf Yves Zachary Zbigniew""".split(),
    ("cyrillic", "f"): """
        Александра Алина Алиса Алла Анастасия Анна Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Диана
        Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кира Клавдия Ксения Лариса Лидия Людмила
        Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Ольга Полина Раиса Светлана София Софья Тамара Татьяна
        Ульяна Юлия Яна""".split(),
    ("cyrillic", "m"): """
        Александр Алексей Анатолий Андрей Антон Аркадий Артём Артур Богдан Борис Вадим Валентин Валерий Василий Виктор
        Виталий Владимир Владислав Вячеслав Геннадий Георгий Глеб Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья
        Кирилл Константин Леонид Максим Матвей Михаил Никита Николай Олег Павел Пётр Роман Руслан Сергей Станислав Степан
        Тимофей Тимур Фёдор Эдуард Юрий Яков Ярослав""".split(),
}
