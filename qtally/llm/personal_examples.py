"""A small labelled table from which personal data is learned: a text a row, in which
{label words} marks personal data. All people, numbers and accounts are made up."""

#: What the marks stand for, several of each.
VALUES = {
    "name": [
        "Anna Keller", "Thompson", "Omar Haddad", "Lee", "Maria Santos", "Okafor", "J. Whitfield", "Elena Petrova", "Schneider",
        "Lucía Romero", "O'Brien", "Jean-Luc Moreau", "Ivanova", "Li Wei Chen", "Müller-Brandt",
    ],
    "tel": [
        "555-0142", "(212) 555-0187", "415-555-0123", "020 7946 0958", "030 555 01 23", "0171 5550123", "089/5550199", "01 99 00 12 34",
        "06.39.98.12.34", "955 550 123", "655-555-012", "312.555.0177", "(0)30 5550110", "5550166",
    ],
    "account": [
        "DE44 5001 0517 5407 3249 31", "GB33 BUKB 2020 1555 5555 55", "FR14 2004 1010 0505 0001 3M02 606", "DE89370400440532013000",
        "ES91 2100 0418 4502 0005 1332", "NL91ABNA0417164300", "IT60 X054 2811 1010 0000 0123 456", "AT611904300234573201",
    ],
}

#: Where personal data stands. Each text is used with several values.
PLACES = """
Dear Mr. {name}, thank you for the letter.
Dear Mrs. {name}, your parcel has arrived.
Yesterday Mr. {name} was not at home.
The form was signed by Mrs. {name} last week.
Ms. {name} will lead the meeting.
We asked Ms. {name}, who knew nothing.
Dr. {name} sees patients on Monday.
Ask for Dr. {name}.
My name is {name} and I live here.
Hello, my name is {name}.
Name: {name}
Patient name: {name}, room 12
Sehr geehrter Herr {name}, vielen Dank.
Sehr geehrte Frau {name}, anbei die Rechnung.
Gestern war Herr {name} verreist.
Morgen kommt Frau {name} vorbei.
Herr {name} ruft morgen an.
Frau {name} hat das Buch.
Monsieur {name} est absent.
La lettre de Madame {name} est perdue.
El Señor {name} no contesta.
La Señora {name} llegó tarde.
Please call {tel} after six.
Then call {tel} at noon.
Call me at {tel} or come by.
Phone: {tel}, open all day
phone {tel}
Tel. {tel}, Montag bis Freitag.
Tel: {tel}
Telefon {tel} oder im Laden.
My phone number is {tel}.
Fax: {tel}
Rufen Sie {tel} an.
Mon téléphone est le {tel} depuis lundi.
Appelez le {tel} pour un rendez-vous.
Mi teléfono es {tel}, gracias.
Mobile: {tel}
IBAN: {account}
IBAN {account} at the savings bank
Pay to {account} by Friday.
Bitte auf {account} überweisen.
The refund goes to account {account}, as agreed.
{account}
""".strip().splitlines()

#: Texts without personal data, many of which look a little like it.
OTHERS = """
The office opens at nine and closes at five.
The meeting of 2021-05-14 was moved to 2021-06-01.
It costs 1,299.00 or 3 payments of 450.
Version 2.14.3 fixes 27 errors in 12 files.
In 1998 there were 14 500 people in the town.
The score was 3-2 after 90 minutes.
Order 4481-22 ships on 12/05/2020.
Chapter 12, pages 101-119, covers the rest.
Between 1914-1918 and 1939-1945 little was built.
Room 204, floor 3, building 12.
The sum of 120 450 000 was paid over 10 years.
Call the function with 3 arguments and 10 rows.
Call it a day. The work is done.
Please call back. Then wait.
The phone rang. Nobody was there.
The number is 12 and not 120.
My phone is old. The screen is broken.
Dear friends, the summer is over.
Dear All, The Garden is open.
Kind words cost nothing. Try it.
The name of the river is unknown.
Its name is older. The Romans used it.
The Times and The Post wrote about it.
New York and Los Angeles are far apart.
On Monday, Paris and London were quiet.
Home Products News Careers Contact Imprint
Berlin Paris London Rome Madrid Vienna Prague Warsaw
Home Home Home Home Home Home Home Home
Monday Tuesday Wednesday Thursday Friday
Reading. Then Lunch. Then more Reading.
It was late. Rain fell. Nobody spoke.
St. The end. Of. In the garden. Er. Und so weiter.
Das Haus am See ist alt. Der Garten auch.
Die Stadt liegt an der Elbe. Im Sommer ist es warm.
Die junge Frau las ein Buch. Der alte Herr schlief.
Le train part de Lyon. Il arrive à midi.
La maison est grande. Elle coûte 250 000 euros.
El Reino era grande. La Plaza de Armas es vieja.
La Loire est longue. Le Havre est un port.
El libro es de Madrid. La casa es nueva.
En 2019 la ciudad tenía 45 300 habitantes.
Copyright 2014 The Authors. All Rights Reserved.
Licensed under the Apache License, Version 2.0
THE END. ALL CAPITALS! THIS IS LOUD!! BUY NOW!!
x = 10; y = 20.5; z = 3e8
GET /index.html HTTP/1.1 200 5120
SELECT a, b FROM t WHERE id = 55501
Error 404: page 12 of 300 not found.
A1 B2 C3 D4 E5 F6
| Place | Year | Total |
| Town | 1990 | 5550123 |
ABC-1234 and XYZ-99 are product codes.
4871316720949013 4871316720949013
2001:db8:12 10.20.30.40 and 8.8.8.8
id 1eb9c654e721b4f812088970e66a6345 in the log
Take 2 eggs, 250 g flour and 10 g salt.
The U.S. team won 4 of 5 games.
Is it true? Yes. Are you sure? No.
Figure 3. Results of the second test.
The parcel number is 993 120 and the weight 2 kg.
""".strip().splitlines()


def _filled(place: str, number: int, times: int = 6) -> list[str]:
    """The text with several values of its label, other ones than its neighbours have."""
    label = place[place.index("{") + 1:place.index("}")]
    values = VALUES[label]
    return [place.replace(f"{{{label}}}", f"{{{label} {values[(number * 5 + i) % len(values)]}}}") for i in range(times)]


EXAMPLES = [text for number, place in enumerate(PLACES) for text in _filled(place, number)] + OTHERS
