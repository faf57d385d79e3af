"""Small labelled table for the personal-data tagger.

Every text is invented; ``{kind|words}`` marks personal data. Numbers follow the
shapes of real ones but belong to nobody.
"""

EXAMPLES = """\
call me at {phone|555-0142} after lunch
phone {phone|(788) 555-2942} for the details
tel. {phone|030 5550 1234} oder per Post
please ring {phone|020 7946 0958} today
the office number is {phone|212-555-0187}, ask for Ann
fax {phone|555.0199} is switched off
reach us under {phone|1-800-555-0175} at night
the {phone|+1 (788) 555-2942} line is busy
téléphone {phone|01 55 55 01 23} le matin
teléfono {phone|915 550 132} por la tarde
mobile: {phone|07700 900123} or leave a note
write to {email|jo.doe17@mail.example.com} soon
my address is {email|j_smith@example.org}, thanks
mail {email|anna(at)example.org} or come by
write to {email|tom.berg (at) example.net} about it
ask {email|lea ( at ) example.org} for the key
mail {email|j.roe (at) example (dot) com} today
{email|ria (at) mail (dot) org}, or come by
reach {email|bo99 (at) example (dot) net}
contact {email|info@example} for help
send it to {email|sam@localhost} instead
schreib an {email|k.lang99@example.net} bitte
the server {ip|192.0.2.44} did not answer
from {ip|203.0.113.9} came a request
host {ip|2001:db8::17} is new
address {ip|198.51.100.23:8080} was blocked
pay with card {card|4111 1111 1111 1112} please
card number {card|5500-0000-0000-0005} expires soon
charge {card|371449635398432} for the order
the card {card|4012888888881882} was refused
and are {card|4916000000005893} in the list
version 2.0 of the program
the general public license, version 3.
licensed under the apache license, version 2.0.
licensed under cc by-nc 4.0.
in 1998 there were 250 people
chapter 12 begins on page 340
between 1914 and 1918 the price rose by 3.5%
about 12,500 copies in 24 hours
the score was 3-2 after 90 minutes
on 2021-03-14 at 10:45 we met
room 101 is on floor 1
from 10 to 20 of 300 were lost
7 8 9 10 11 12
it costs 19.99 or 1,299.00 in total
isbn 978-3-16-148410-0 is a book
section 4.3.2 explains it
token = "9f8a7b6c5d4e3f2a1b0c" in the file
x = 4a5b6c7d8e9f
follow @example for news
meet @ noon by the gate
a 10x20 table with 4 legs
the 3rd of 12 parts
100000 200000 300000
order 20481 shipped on 04/05/2020
"""
