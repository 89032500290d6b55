"""Views, standard reports and ad hoc SQL over products and sales."""
